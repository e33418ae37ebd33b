"""Byte-level BPE by dynamic programming over prefixes.

In a BPE vocabulary the encoding of a byte string ends in exactly one token,
and two tokens may stand next to each other only if encoding their joined
bytes gives them back.  So for every prefix it is enough to store the length
of its last token: the encoding of the whole string is read off backwards.
Appending bytes keeps all stored values, and after an edit only the prefixes
from the first changed byte on are worked out again.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callstream.llm.text import read_documents

#: Pattern that splits a text into the pieces that are encoded separately.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Encoded words a task remembers, at most; then it starts afresh.
REMEMBERED = 1_000_000
#: Texts that a task encodes together.
TOGETHER = 2_000

_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
_LONE_SPACE = re.compile(r" (?!\S)")


def read_ranks(content: str) -> dict[bytes, int]:
    """Ranks from the text of a rank file: a base64 token and its id per line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line.strip())}


def merge(data: bytes, ranks: dict[bytes, int], until: int = 1) -> list[bytes]:
    """BPE as it is defined: join the neighbours with the lowest rank until
    none has one, or ``until`` parts are left."""
    parts = [data[i:i + 1] for i in range(len(data))]
    while len(parts) > until:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks) + 1), i)
                       for i in range(len(parts) - 1))
        if rank > len(ranks):
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class PrefixEncoder:
    """Encoder whose state is, for each prefix of ``data``, the length of its last token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.halves: dict[bytes, list[bytes]] = {}
        self.clear()

    def clear(self) -> None:
        self.data, self.last = b"", [0]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that reach the last (``side`` -1) or first (0) byte of the
        token while it is being merged, each with the rank of its next merge."""
        found, until = [], len(self.ranks) + 1
        while True:
            found.append((token, until))
            if len(token) == 1:
                return found
            if token not in self.halves:
                self.halves[token] = merge(token, self.ranks, until=2)
            until, token = self.ranks[token], self.halves[token][side]

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` may follow ``left`` (empty: start of the string).

        It may not if two parts that meet at the border merge with each other
        before either merges inwards; of equal ranks the one further left goes
        first.
        """
        known = self.pairs.get((left, right))
        if known is None:
            if left:
                ranks = self.ranks
                known = not any(
                    max(ranks[x], ranks[y]) < ranks.get(x + y, -1) < until_x
                    and ranks[x + y] <= until_y
                    for x, until_x in self._edge(left, -1) for y, until_y in self._edge(right, 0))
            else:
                known = merge(right, self.ranks) == [right]
            self.pairs[left, right] = known
        return known

    def append(self, more: bytes) -> None:
        """Extend the string; the stored prefixes stay valid."""
        first = len(self.data)
        self.data = data = self.data + more
        last, ranks, longest = self.last, self.ranks, self.longest
        for end in range(first + 1, len(data) + 1):
            for start in range(max(0, end - longest), end):
                token = data[start:end]
                if token in ranks and self._fits(data[start - last[start]:start], token):
                    last.append(end - start)
                    break
            else:
                raise ValueError(f"byte {data[end - 1]} is not in the vocabulary")

    def replace(self, data: bytes) -> None:
        """Change the string to ``data``, keeping what is stored for the common prefix."""
        same = len(os.path.commonprefix([self.data, data]))
        self.data = data[:same]
        del self.last[same + 1:]
        self.append(data[same:])

    def tokens(self) -> list[int]:
        """Ids of the whole string."""
        found, end = [], len(self.data)
        while end:
            start = end - self.last[end]
            found.append(self.ranks[self.data[start:end]])
            end = start
        return found[::-1]


class WordIds(dict):
    """Ids (little-endian unsigned 32-bit) of words after a fixed ``lead``.

    A word that is not known yet is split by the pattern and encoded.
    """

    def __init__(self, encoder: PrefixEncoder, pieces: regex.Pattern, lead: str):
        super().__init__()
        self.encoder, self.pieces, self.lead = encoder, pieces, lead

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and word[-2:-1].isalpha():  # a piece of its own
            return self[word[:-1]] + np.array(self.encoder.ranks[word[-1].encode()], "<u4").tobytes()
        ids: list[int] = []
        for piece in self.pieces.findall(self.lead + word):
            data = piece.encode()
            whole = self.encoder.ranks.get(data)
            if whole is None:
                self.encoder.replace(data)
                ids += self.encoder.tokens()
            else:
                ids.append(whole)
        found = np.array(ids, "<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found


class TextEncoder:
    """Whole texts to ids and back.

    A text is cut before every space that a visible character follows.  No
    piece of the pattern spans such a place, so the parts are encoded one by
    one and most of them are already known.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        encoder, pieces = PrefixEncoder(ranks), regex.compile(pattern)
        self.first, self.later = (WordIds(encoder, pieces, lead) for lead in ("", " "))
        self.bytes_of = {rank: token for token, rank in ranks.items()}

    def _parts(self, text: str) -> list[str]:
        if _LONE_SPACE.search(text) or text[:1] == " ":
            return _SPACE_BEFORE_WORD.split(text)
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        Words that are new are encoded in sorted order, so that each shares
        the stored prefixes of the one before.
        """
        parts = [self._parts(text) for text in texts]
        for word in sorted(w for w in set().union(*parts) if w not in self.later):
            self.later[word]
        return [self.first[p[0]] + b"".join(map(self.later.__getitem__, p[1:])) for p in parts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_ENCODERS: dict[str, TextEncoder] = {}


def _encoder(content: str) -> TextEncoder:
    """The encoder of a rank file, kept by the worker process between tasks."""
    name = hashlib.sha256(content.encode()).hexdigest()
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = TextEncoder(read_ranks(content))
    return _ENCODERS[name]


def encode_texts(docs: DataFrame, rank_file: str, keep: list[str]) -> DataFrame:
    """Encode and decode ``text`` of every row.

    Returns ``keep`` and ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``decoded`` (the bytes that the ids stand for).  A null text
    counts as empty and has no tokens.  ``rank_file`` is read here and sent to
    the tasks, so executors need no copy of it.
    """
    with open(rank_file, encoding="ascii") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in batches:
            for first in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(first, TOGETHER)
                ids = encoder.encode(part.column(part.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())],
                    [*part.schema.names[:-1], "n_tokens", "ids", "decoded"])

    schema = (kept.drop("_text").schema.add("n_tokens", "long").add("ids", "binary")
              .add("decoded", "binary"))
    return kept.mapInArrow(rows, schema)


def document_tokens(spark: SparkSession, data_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to:
    ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``tokenizer_dir`` holds the rank file and defaults to the environment
    variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_texts(read_documents(spark, data_dir),
                           os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), ["doc_id"])
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
