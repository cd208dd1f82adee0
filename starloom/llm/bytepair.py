"""Byte-level BPE encoding and decoding, with giant documents encoded in parallel and joined in a tree.

A text can be cut between a visible character and white space without changing
its ids. Where a giant document has no such place for a long stretch, it is cut
anywhere, and the parts are joined again in pairs, then the pairs in pairs, and
so on. To join two parts, the text around the cut is encoded once more, in a
window that grows until its first and last id are those that the parts have
there. Any two neighbours in the result then stand as they do in some correct
encoding, and only one sequence of ids has this property: that of the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import map_rows, text_key
from starloom.sources.warehouse import stored

#: Characters in a part; longer documents are split.
CHUNK = 1 << 16
#: Ids on either side of a cut that the first window covers: more than any special token or contraction has.
WINDOW = 32

_LAST_BREAK = re.compile(r"(?s).*[!-~](?=[\x20\x09-\x0D])")


class Codec:
    """Encoder and decoder of one tokenizer file (byte-level BPE)."""

    def __init__(self, tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        self.inner = self._continuations(ByteLevel)

    def _continuations(self, byte_level) -> set[int]:
        """Ids whose text begins inside a character of several bytes."""
        # The letters that stand for the bytes 0x80 to 0xBF, read off characters that end in them.
        alphabet = byte_level(add_prefix_space=False, use_regex=False)
        letters = {alphabet.pre_tokenize_str(chr(c))[0][0][1] for c in range(0x80, 0xC0)}
        return {i for token, i in self.tokenizer.get_vocab().items() if token[0] in letters}

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def join(self, left: list[int], right: list[int], window: int = WINDOW) -> list[int]:
        """Ids of two texts set together, from the ids of each."""
        while True:
            a, b = max(0, len(left) - window), min(len(right), window)
            while a and left[a] in self.inner:
                a -= 1
            while b < len(right) and right[b] in self.inner:
                b += 1
            ids = self.encode(self.decode(left[a:] + right[:b]))
            if (a == 0 or ids[0] == left[a]) and (b == len(right) or ids[-1] == right[b - 1]):
                return left[:a] + ids + right[b:]
            window *= 2


@lru_cache(maxsize=2)
def codec(tokenizer: bytes) -> Codec:
    return Codec(tokenizer)


def parts_of(text: str, chunk: int) -> list[tuple[int, int, str]]:
    """``(stretch, part, text)`` in order. Only parts of one stretch have to be joined."""
    parts, start, stretch, part = [], 0, 0, 0
    while start < len(text):
        end = min(len(text), start + chunk)
        found = _LAST_BREAK.match(text, start, end) if end < len(text) else None
        stop = found.end() if found else end
        parts.append((stretch, part, text[start:stop]))
        stretch, part = (stretch + 1, 0) if found else (stretch, part + 1)
        start = stop
    return parts


def encode_documents(
    docs: DataFrame, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """``(id, text_hash, ids)`` for each row of ``docs``: the same ids as encoding the text whole.

    ``tokenizer`` is the content of a tokenizer file. Null and empty texts have
    no ids; repeated rows each get their ids. Texts of up to ``chunk``
    characters are encoded in one go. Special tokens written out in a text are
    read as such. Where a long stretch repeats one pattern, no window agrees
    before it covers the stretch, and one task encodes it. Other columns are
    not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    key = f"id {id_type}, text_hash long"
    rows = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    giant = F.coalesce(F.length("text") > chunk, F.lit(False))

    def encode(doc, text_hash, text):
        yield doc, text_hash, codec(tokenizer).encode(text or "")

    def split(doc, text_hash, text):
        for stretch, part, piece in parts_of(text, chunk):
            yield doc, text_hash, stretch, part, piece

    def encode_part(doc, text_hash, stretch, part, text):
        yield doc, text_hash, stretch, part, codec(tokenizer).encode(text)

    def join(doc, text_hash, stretch, part, pair):
        ids = pair[0]["ids"] if len(pair) == 1 else codec(tokenizer).join(pair[0]["ids"], pair[1]["ids"])
        yield doc, text_hash, stretch, part, ids

    whole = map_rows(rows.where(~giant), encode, f"{key}, ids array<int>", at_once=1024)
    giants = rows.where(giant)
    place = f"{key}, stretch int, part int"
    pieces = map_rows(giants.dropDuplicates(["id", "text_hash"]), split, f"{place}, text string", at_once=64)
    spread = pieces.repartition("id", "text_hash", "stretch", "part")  # one document's parts go to many tasks
    parts = stored(map_rows(spread, encode_part, f"{place}, ids array<int>", at_once=64), "bytepair-parts")
    count = (parts.agg(F.max("part")).first()[0] or 0) + 1
    while count > 1:
        pairs = parts.groupBy("id", "text_hash", "stretch", F.expr("part div 2").cast("int").alias("part")).agg(
            F.sort_array(F.collect_list(F.struct(F.col("part"), "ids"))).alias("pair")
        )
        parts = map_rows(pairs, join, f"{place}, ids array<int>", at_once=1)
        count = (count + 1) // 2
    joined = parts.groupBy(F.struct("id", "text_hash").alias("_key")).agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("stretch", "ids"))), lambda p: p["ids"])).alias("ids")
    )
    long = giants.select("id", "text_hash", F.struct("id", "text_hash").alias("_key")).join(joined, "_key")
    return whole.unionByName(long.select("id", "text_hash", "ids"))


def decode_documents(encoded: DataFrame, tokenizer: bytes, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """``(id, text)`` for each row of ``encoded``; null ids give null text."""

    def decode(doc, ids):
        yield doc, None if ids is None else codec(tokenizer).decode(ids)

    id_type = encoded.schema[id_col].dataType.simpleString()
    return map_rows(encoded.select(id_col, ids_col), decode, f"id {id_type}, text string", at_once=1024)
