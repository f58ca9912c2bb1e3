"""Token counts of a lower-casing word BPE, with most words counted by look-up instead of merging."""

from __future__ import annotations

import json
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.bpe import NEVER, Recent, merge, pieces

END = "</w>"


def byte_letters() -> dict[int, str]:
    """A printable character for each byte: itself where printable in Latin-1, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Counter:
    """Counts tokens as the vocabulary file defines them: special strings, split pattern and merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.letters = byte_letters()
        self.whole = self._whole(spec["model"]["vocab"])
        self.chunks = Recent(self._chunk)

    def _merged(self, symbols: str) -> list[str]:
        rank = self.ranks.get
        return merge([*symbols[:-1], symbols[-1] + END], lambda a, b: rank((a, b), NEVER))

    def _whole(self, vocabulary) -> set[str]:
        """The words that merging turns into a single token, proved once per vocabulary."""
        words = (token.removesuffix(END) for token in vocabulary if token.endswith(END) and token != END)
        return {word for word in words if len(self._merged(word)) == 1}

    def _chunk(self, chunk: str) -> int:
        parts = self.special.split(chunk)
        return len(parts) - 1 + sum(map(self._plain, parts))

    def _plain(self, text: str) -> int:
        # Letters are lowered one by one, so a final sigma is not treated apart.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        total = 0
        for piece in self.split.findall(text):
            symbols = "".join(map(self.letters.__getitem__, piece.encode()))
            total += 1 if symbols in self.whole else len(self._merged(symbols))
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; no token spans a space, so each chunk between spaces is counted alone."""
        return sum(map(self.chunks.__getitem__, text.split(" ")))


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, ``n_bytes`` (UTF-8) and ``n_tokens``; a null text counts as empty.

    ``vocabulary`` is the path of a tokenizer file that this process can open; what it defines is
    sent to the executors. Other columns are not carried.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    shared = docs.sparkSession.sparkContext.broadcast(Counter(vocabulary))

    def count(batches):
        own = shared.value
        for batch in batches:
            for part in pieces(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                columns = [part.column("id"), pa.array([len(t.encode()) for t in texts], pa.int64())]
                columns.append(pa.array(map(own.count, texts), pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_col)
