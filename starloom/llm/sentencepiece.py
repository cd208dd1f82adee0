"""SentencePiece encoding and decoding, with giant documents split by a max-plus parallel scan.

Byte-pair encoding reads a text as a whole, so a text cannot simply be cut.
But an encoding is a chain of pieces of which any two neighbours would also be
encoded as these two pieces, and only one such chain covers a text. Each chunk
of a giant document therefore gives a transfer matrix: from every piece that
may lie across its left cut to every piece that may lie across its right cut,
0 if such a chain joins them and minus infinity if not. Max-plus products of
these matrices, which can be grouped in any order, tell which piece lies
across each cut, and the chunks are then encoded on their own between these
pieces.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import map_rows, text_key
from starloom.sources.warehouse import stored

#: Characters in a chunk; longer documents are split.
CHUNK = 1 << 16
SPACE = "▁"  # how pieces write a space


class Codec:
    """Encoder and decoder of one byte-pair model with byte fallback."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [
            bytes([int(p[1:-1], 16)]) if self.model.is_byte(i)
            else b"" if self.model.is_control(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.pieces = {p.replace(SPACE, " ") for i, p in enumerate(pieces) if len(self.bytes[i]) and not self.model.is_byte(i)}
        self.longest = max(map(len, self.pieces))
        if any("\n" in p or " " in p.strip(" ") or p.endswith(" ") and p.strip(" ") for p in self.pieces):
            raise ValueError("only models whose pieces hold no line break, and spaces only in front, can be split")
        self._after_break = len(self.model.encode("\n"))
        self._fits: dict[tuple[str, str], bool] = {}
        self.checked = lru_cache(maxsize=1)(self._checked)  # copies of a document follow each other

    def _checked(self, text: str) -> tuple[list[int], bool]:
        """Ids of ``text``, and whether they decode to it."""
        ids = self.encode(text)
        return ids, self.decode(ids) == text

    def encode(self, text: str, inside: bool = False) -> list[int]:
        """Ids of ``text``; ``inside`` leaves out the space that is set before the start of a document."""
        if not inside:
            return self.model.encode(text)
        return self.model.encode("\n" + text)[self._after_break :]  # no piece joins a line break to its neighbours

    def decode(self, ids: list[int], inside: bool = False) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text if inside else text[1:]

    def follows(self, left: str, right: str) -> bool:
        """Whether two pieces can be neighbours. A character without a piece stays alone, beside anything."""
        if left not in self.pieces or right not in self.pieces:
            return True
        if (left, right) not in self._fits:
            if len(self._fits) > 200_000:
                self._fits.clear()
            ids = self.encode(left + right, inside=True)
            self._fits[left, right] = len(ids) == 2 and self.bytes[ids[0]] == left.encode()
        return self._fits[left, right]

    def across(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Spans of all pieces and single characters that hold the character before ``cut``."""
        return [
            (a, b)
            for a in range(max(0, cut - self.longest), cut)
            for b in range(cut, min(len(text), a + self.longest) + 1)
            if b - a == 1 or text[a:b] in self.pieces
        ]

    def chain(self, text: str, start: tuple[int, int], stop: int, known: list[dict[int, int]]) -> dict[int, int]:
        """Start of the last piece, for every end up to ``stop`` of a chain that begins with the piece ``start``.

        Chains from different pieces soon agree. Once one agrees with a
        ``known`` chain over the length of the longest piece, it goes on alike.
        """
        last = {start[1]: start[0]}
        for end in range(start[1] + 1, stop + 1):
            for a in range(max(start[1], end - self.longest), end):
                if a in last and (end - a == 1 or text[a:end] in self.pieces):
                    if self.follows(text[last[a] : a], text[a:end]):
                        last[end] = a
                        break
            if end % 64 == 0:
                tail = range(end - self.longest, end + 1)
                for other in known:
                    if all(i in last and last[i] == other.get(i) for i in tail):
                        return other | last
        return last

    def transfer(self, text: str, left: int, right: int) -> np.ndarray:
        """Matrix from the pieces across ``left`` to those across ``right``; a cut at either end of the text has one state."""
        enter = self.across(text, left) if left else [(0, 0)]
        leave = self.across(text, right) if right < len(text) else None
        # Pieces hold spaces only in front, so a space after another character always starts one.
        breaks = [i for i in range(max(left, 1), right) if text[i] == " " != text[i - 1]] if right > left else []
        matrix = np.full((len(enter), len(leave) if leave else 1), -np.inf)

        def reached(last: dict[int, int]) -> np.ndarray:
            if leave is None:
                return np.array([0.0 if len(text) in last else -np.inf])
            return np.array([
                0.0 if a in last and self.follows(text[last[a] : a], text[a:b]) else -np.inf
                for a, b in leave
            ])

        known: list[dict[int, int]] = []
        stop = min(len(text), right + self.longest)
        after = reached(self.chain(text, (breaks[-1], breaks[-1]), stop, known)) if breaks else None
        for i, piece in enumerate(enter):
            if breaks:
                if breaks[0] in self.chain(text, piece, breaks[0], known):
                    matrix[i] = after
            else:
                known.append(self.chain(text, piece, stop, known))
                matrix[i] = reached(known[-1])
        return matrix


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    return Codec(model)


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def states(matrices: list[np.ndarray]) -> list[int]:
    """For the cut after each matrix but the last, the state on the best path through all of them."""
    before, after = [matrices[0]], [matrices[-1]]
    for m in matrices[1:-1]:
        before.append(times(before[-1], m))
    for m in matrices[-2:0:-1]:
        after.append(times(m, after[-1]))
    return [int(np.argmax(f[0] + g[:, 0])) for f, g in zip(before, reversed(after))]


def encode_documents(
    docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """``(id, text_hash, ids, restored)`` for each row of ``docs``: the same ids as encoding the text whole.

    ``restored`` says whether decoding ``ids`` gave the text back; it fails only
    where a text holds the character that pieces write for a space. Null and
    empty texts have no ids. Repeated rows each get their ids. ``model`` is the
    content of a byte-pair model file with byte fallback. Texts of up to
    ``chunk`` characters are encoded in one go. Other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    key = f"id {id_type}, text_hash long"
    rows = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    giant = F.coalesce(F.length("text") > chunk, F.lit(False))

    def encode(doc, text_hash, text):
        yield doc, text_hash, *codec(model).checked(text or "")

    def split(doc, text_hash, text):
        text, margin = " " + text, codec(model).longest  # the space that is set before the start of a document
        cuts = [*range(0, len(text) - margin, chunk), len(text)]
        for part, (left, right) in enumerate(zip(cuts, cuts[1:])):
            begin = max(0, left - margin)
            yield doc, text_hash, part, begin, text[begin : right + margin], left - begin, right - begin

    def measure(doc, text_hash, part, begin, window, left, right):
        coder = codec(model)
        ends = [b for _, b in coder.across(window, right)] if right < len(window) else [right]
        yield doc, text_hash, part, begin, window, coder.transfer(window, left, right).tolist(), [begin + b for b in ends]

    def scan(doc, text_hash, parts):
        begin = 0
        chosen = states([np.array(p["matrix"]) for p in parts]) if len(parts) > 1 else []
        for p, state in zip(parts, [*chosen, 0]):
            yield doc, text_hash, p["part"], begin, p["ends"][state]
            begin = p["ends"][state]

    def encode_part(doc, text_hash, part, offset, text, begin, end):
        coder, text = codec(model), text[begin - offset : end - offset]
        ids = coder.encode(text, inside=True)
        yield doc, text_hash, part, ids, coder.decode(ids, inside=True) == text

    whole = map_rows(rows.where(~giant), encode, f"{key}, ids array<int>, restored boolean", at_once=256)
    giants = rows.where(giant)
    windows = map_rows(
        giants.groupBy("id", "text_hash").agg(F.first("text").alias("text")), split,
        f"{key}, part int, offset int, text string, begin int, end int", at_once=64,
    )
    # A set number of tasks: the rows are few and small, but each takes long.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = stored(
        map_rows(
            windows.repartition(tasks, "id", "text_hash", "part"), measure,
            f"{key}, part int, offset int, text string, matrix array<array<double>>, ends array<int>", at_once=64,
        ),
        "pieces-chunks",
    )
    parts = chunks.groupBy("id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("part", "matrix", "ends"))).alias("parts")
    )
    bounds = map_rows(parts, scan, f"{key}, part int, begin int, end int")
    part_key = F.struct("id", "text_hash", "part").alias("_part")
    placed = chunks.select("id", "text_hash", "part", "offset", "text", part_key).join(
        bounds.select(part_key, "begin", "end"), "_part"
    )
    encoded = map_rows(
        placed.select("id", "text_hash", "part", "offset", "text", "begin", "end"), encode_part,
        f"{key}, part int, ids array<int>, restored boolean", at_once=64,
    )
    joined = encoded.groupBy(F.struct("id", "text_hash").alias("_key")).agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("part", "ids"))), lambda p: p["ids"])).alias("ids"),
        F.every("restored").alias("restored"),
    )
    long = giants.select("id", "text_hash", F.struct("id", "text_hash").alias("_key")).join(joined, "_key")
    return whole.unionByName(long.select("id", "text_hash", "ids", "restored"))


def decode_documents(encoded: DataFrame, model: bytes, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """``(id, text)`` for each row of ``encoded``; null ids give null text."""

    def decode(doc, ids):
        yield doc, None if ids is None else codec(model).decode(ids)

    id_type = encoded.schema[id_col].dataType.simpleString()
    return map_rows(encoded.select(id_col, ids_col), decode, f"id {id_type}, text string", at_once=1024)
