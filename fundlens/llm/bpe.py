"""Byte-level BPE encoding and decoding as a streaming transducer.

BPE applies its merges in order of rank, so it seems to need the whole input
before the first token is known.  It does not: two neighbouring tokens of a
result depend only on each other (`_stay_apart`), so the last token of every
prefix follows from the last tokens of shorter prefixes.  No token is longer
than the longest merge result, the *lookahead*; once the last `lookahead`
prefixes agree on an earlier boundary, whatever follows cannot move it, and
the tokens before it are emitted and forgotten.  Memory is bounded by that
window, not by the text.

Decoding feeds the tokens' bytes to an incremental UTF-8 state machine, which
holds back an unfinished character until its remaining bytes arrive.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import itertools
import json
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# How this family of vocabularies cuts a text into pieces that never share a token.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# A lone space between two other characters always begins a piece, so words can be encoded one by one.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_WIDE_SPACE = re.compile(r"\s\s|^\s|\s$")
_HEAD = 5
_CHARACTERS_AT_ONCE = 1 << 20
_CACHED_WORDS = 500_000


def byte_of_character() -> dict[str, int]:
    """The printable stand-in that vocabulary files use for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = itertools.count(256)
    return {chr(b if b in printable else next(spare)): b for b in range(256)}


class ByteBpe:
    """Encoder and decoder for one vocabulary file in the `tokenizers` JSON format."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        as_byte = byte_of_character()
        ids = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(map(as_byte.__getitem__, t)) for t, i in ids.items()}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._rank: dict[int, int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (ids[left], ids[right]), ids[left + right]
            self._merged[pair] = rank
            if token not in self._parts:
                self._parts[token], self._rank[token] = pair, rank
        self._apart: dict[tuple[int, int], bool] = {}
        self._ids = {b: i for i, b in self.token_bytes.items() if self._arises(i)}
        self.lookahead = max(map(len, self._ids))
        self._longest: dict[bytes, int] = {}  # of the tokens that begin with these bytes
        for token in self._ids:
            if len(token) >= _HEAD:
                self._longest[token[:_HEAD]] = max(len(token), self._longest.get(token[:_HEAD], 0))
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self._cache: dict[bytes | str, bytes] = {}

    def _stay_apart(self, left: int, right: int, before: float) -> bool:
        """Whether merging left+right, up to the merge ranked `before`, never crosses their border.

        Undoes the two tokens' merges from the last to the first and looks at
        every pair of neighbours that stood at the border in between.
        """
        while True:
            merge = self._merged.get((left, right))
            if merge is not None and merge < before:
                return False
            rank_left, rank_right = self._rank.get(left, -1), self._rank.get(right, -1)
            if rank_left < 0 and rank_right < 0:
                return True
            if rank_left > rank_right:
                before, left = rank_left, self._parts[left][1]
            else:  # of equal merges the leftmost comes first, so the border's own turn precedes this one
                before, right = rank_right + 0.5, self._parts[right][0]

    def _arises(self, token: int) -> bool:
        """Whether encoding a token's own bytes gives that token."""
        if token not in self._parts:
            return len(self.token_bytes[token]) == 1
        left, right = self._parts[token]
        return self._arises(left) and self._arises(right) and self._stay_apart(left, right, self._rank[token])

    def _follows(self, left: int, right: int) -> bool:
        known = self._apart.get((left, right))
        if known is None:
            if len(self._apart) >= 4 * _CACHED_WORDS:
                self._apart.clear()
            known = self._apart[left, right] = self._stay_apart(left, right, float("inf"))
        return known

    def stream(self, chunks: Iterator[bytes]) -> Iterator[int]:
        """Tokens of one piece that arrives in chunks, each as soon as it is final."""
        text, last = b"", [-1]  # last[i]: the last token of the first i bytes that are still held
        before = None  # the token in front of the held bytes
        check = 2 * self.lookahead
        for chunk in chunks:
            for start in range(0, len(chunk), self.lookahead):
                text += chunk[start : start + self.lookahead]
                for end in range(len(last), len(text) + 1):
                    for begin in range(max(0, end - self.lookahead), end):
                        token = self._ids.get(text[begin:end])
                        if token is not None and (
                            self._follows(last[begin], token) if begin else before is None or self._follows(before, token)
                        ):
                            last.append(token)
                            break
                if len(text) >= check:
                    settled = self._common_border(last)
                    if settled:
                        *_, before = done = self._tokens(last, settled)
                        yield from done
                        text, last = text[settled:], [-1, *last[settled + 1 :]]
                    check = max(2 * self.lookahead, 2 * len(text))
        yield from self._tokens(last, len(text))

    def _common_border(self, last: list[int]) -> int:
        """The last border that the encodings of the newest prefixes share."""
        borders = set(range(max(0, len(last) - self.lookahead), len(last)))
        while len(borders) > 1:
            end = max(borders)
            borders.remove(end)
            borders.add(end - len(self.token_bytes[last[end]]))
        return borders.pop()

    def _tokens(self, last: list[int], end: int) -> list[int]:
        tokens = []
        while end:
            tokens.append(last[end])
            end -= len(self.token_bytes[last[end]])
        return tokens[::-1]

    def _encode_short(self, piece: bytes) -> list[int]:
        """Tokens of a piece within the lookahead, where nothing is final before its end.

        Takes the longest token that may follow the one before it, and steps
        back from positions that lead nowhere.
        """
        whole = self._ids.get(piece)
        if whole is not None:
            return [whole]
        ids, apart, longest, n = self._ids, self._apart, self._longest, len(piece)
        tokens, starts, dead = [], [], set()
        begin, end = 0, min(n, longest.get(piece[:_HEAD], _HEAD - 1))
        while begin < n:
            while end > begin:
                if end not in dead:
                    token = ids.get(piece[begin:end])
                    if token is not None:
                        if not tokens:
                            break
                        follows = apart.get((tokens[-1], token))
                        if self._follows(tokens[-1], token) if follows is None else follows:
                            break
                end -= 1
            if end > begin:
                tokens.append(token)
                starts.append(begin)
                begin, end = end, min(n, end + longest.get(piece[end : end + _HEAD], _HEAD - 1))
            else:
                dead.add(begin)
                end = begin - 1
                begin = starts.pop()
                tokens.pop()
        return tokens

    def _encode_word(self, word: str) -> bytes:
        """Token ids of a word with the space before it."""
        ids = self._encode_pieces(" " + word)
        if len(word) <= 64 and len(self._cache) < _CACHED_WORDS:
            self._cache[word] = ids
        return ids

    def _encode_pieces(self, word: str) -> bytes:
        tokens = []
        for piece in PIECES.findall(word):
            data = piece.encode("utf-8", "replace")
            tokens += self._encode_short(data) if len(data) <= self.lookahead else self.stream(iter([data]))
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def encode_blocks(self, text: str) -> Iterator[bytes]:
        """A text's token ids as little-endian 32-bit integers, in blocks of bounded size."""
        start = 0
        for special in self._specials.finditer(text) if self._specials else ():
            yield from self._plain_blocks(text[start : special.start()])
            yield self.special[special.group()].to_bytes(4, "little")
            start = special.end()
        yield from self._plain_blocks(text[start:] if start else text)

    def _plain_blocks(self, text: str) -> Iterator[bytes]:
        known, encode = self._cache.get, self._encode_word
        start = 0
        while start < len(text):
            cut = _BETWEEN_WORDS.search(text, start + _CHARACTERS_AT_ONCE) if len(text) > start + _CHARACTERS_AT_ONCE else None
            part = text[start : cut.start()] if cut else text[start:]
            first, *words = _BETWEEN_WORDS.split(part) if _WIDE_SPACE.search(part) else part.split(" ")
            if start:
                words.insert(0, first)
            else:
                yield self._encode_pieces(first)
            yield b"".join([known(w) or encode(w) for w in words])
            start += len(part) + 1

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(b"".join(self.encode_blocks(text)), "<u4").tolist()

    def decode_blocks(self, blocks: Iterator[bytes]) -> Iterator[str]:
        """Text of token ids that arrive in blocks; bytes that are no UTF-8 become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for block in blocks:
            yield machine.decode(b"".join(map(self.token_bytes.__getitem__, np.frombuffer(block, "<u4").tolist())))
        yield machine.decode(b"", final=True)

    def decode(self, ids: list[int]) -> str:
        return "".join(self.decode_blocks(iter([np.array(ids, "<u4").tobytes()])))


@functools.lru_cache(maxsize=2)
def _loaded(vocabulary_json: str) -> ByteBpe:
    return ByteBpe(vocabulary_json)


def encode_table(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id", text_column: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """Encode and decode every text: id, n_tokens, ids_sha256, decoded_sha256 and, if asked for, token_ids.

    ids_sha256 is taken over the ids as little-endian 32-bit integers and
    decoded_sha256 over the decoded text in UTF-8.  A null text counts as
    empty; null or repeated ids and repeated texts each keep their own row;
    other columns are ignored.  The vocabulary (a few MB, whatever the
    corpus) is read once and sent along with the tasks.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(vocabulary.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids_hash, text_hash, n, kept = hashlib.sha256(), hashlib.sha256(), 0, []

                def blocks():
                    nonlocal n
                    for block in bpe.encode_blocks(text.as_py() or ""):
                        ids_hash.update(block)
                        n += len(block) // 4
                        if with_ids:
                            kept.append(block)
                        yield block

                for part in bpe.decode_blocks(blocks()):
                    text_hash.update(part.encode("utf-8"))
                ids = [np.frombuffer(b"".join(kept), "<u4").astype(np.int32)] if with_ids else []
                rows.append((n, ids_hash.hexdigest(), text_hash.hexdigest(), *ids))
            n, ids_sha, text_sha, *ids = zip(*rows) if rows else ((),) * (3 + with_ids)
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
            names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array(ids[0], pa.list_(pa.int32())))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")).mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def token_digests(spark, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document, for comparing corpora and tokenizers."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_table(spark.read.parquet(f"{data_dir}/documents.parquet"), path, with_ids=False)
