"""Byte-level BPE encoding and decoding of text columns with the tokenizers library.

The vocabulary is a rank file: one base64 token and its rank per line. A rank
file names no merges, so every way to build a token from two others becomes a
merge, in rank order.

Words repeat, so a column of texts is cut into pieces where no token can span the
cut, and each distinct piece is encoded once.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from edrflow.llm.words import column_bytes, cut_at_words, text_slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A word of letters up to U+00FF, with the space before it.
LATIN_WORD = re.compile("[ ]?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")

# Words that the encoder of each Python worker remembers.
CACHED_WORDS = 100_000


@lru_cache(maxsize=1)
def byte_table() -> dict[int, str]:
    """The printable character that stands for each byte: itself where it has a visible
    Latin-1 character, else the next free one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encode texts to token ids and back, with the character span of each token."""

    def __init__(self, rank_path: str):
        with open(rank_path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        table = byte_table()
        self.shown_bytes = {byte: shown for byte, shown in table.items() if byte != ord("\n")}
        shown = {token: "".join(map(table.__getitem__, token)) for token in self.ranks}
        merges = []
        for token in sorted(self.ranks, key=self.ranks.get):
            halves = ((token[:i], token[i:]) for i in range(1, len(token)))
            pairs = [(self.ranks[a], self.ranks[b], a, b) for a, b in halves if a in self.ranks and b in self.ranks]
            merges += [(shown[a], shown[b]) for _, _, a, b in sorted(pairs)]
        vocabulary = {shown[token]: rank for token, rank in self.ranks.items()}
        model = models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True, cache_capacity=CACHED_WORDS)
        self.tokenizer = Tokenizer(model)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, whole; the empty text has none."""
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Like ``encode``, but a plain word, which the split pattern leaves whole, goes straight to the model."""
        words = [piece if LATIN_WORD.fullmatch(piece) else "" for piece in pieces]
        shown = "\n".join(words).encode().decode("latin-1").translate(self.shown_bytes).split("\n")
        others = iter(self.encode([piece for piece, word in zip(pieces, words) if not word]))
        tokenize = self.tokenizer.model.tokenize
        return [[token.id for token in tokenize(word)] if word else next(others) for word in shown] if pieces else []

    def encode_column(self, column: pa.Array) -> list[list[int]]:
        """Token ids of each row of a text column; null has none."""
        data, at = column_bytes(column)
        starts, ends, keys = cut_at_words(data, at)
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        raw = data.tobytes()
        found = self._encode_pieces([raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        size = np.array([len(ids) for ids in found], dtype=np.int64)
        begin, size = (np.cumsum(size) - size)[which], size[which]
        upto = np.concatenate([[0], np.cumsum(size)])
        flat = np.fromiter((i for ids in found for i in ids), dtype=np.int32)
        ids = flat[np.repeat(begin - upto[:-1], size) + np.arange(upto[-1])].tolist()
        bounds = upto[np.searchsorted(starts, at)].tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode_with_offsets(self, text: str) -> list[tuple[int, int, int]]:
        """(id, first character, end character) of each token. Tokens that share the
        bytes of one character all span that character."""
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return [(i, start, end) for i, (start, end) in zip(found.ids, found.offsets)]

    def decode_bytes(self, ids: list[int]) -> bytes:
        """The exact bytes the ids stand for, also where they end within a character."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """The text the ids stand for; bytes that form no whole character become U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(rank_path: str) -> BytePairCodec:
    """One codec per Python worker and rank file."""
    return BytePairCodec(rank_path)


def share_rank_file(df: DataFrame, tokenizer_dir: str | None) -> str:
    """Ship the rank file to every executor and return its name there."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    df.sparkSession.sparkContext.addFile(os.path.join(folder, RANK_FILE))
    return RANK_FILE


def encode_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text", digests: bool = False
) -> DataFrame:
    """One row per document: ``id_col``, ``n_tokens`` and ``ids``, the token ids of the whole text.

    Every text is decoded again from its ids, and a difference stops the job. With
    ``digests`` the ids are replaced by ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded bytes). A null text counts as empty
    and has no tokens; special tokens in a text are ordinary text. Other columns are
    ignored, repeated rows stay, and an empty table gives an empty result."""
    name = share_rank_file(docs, tokenizer_dir)
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        coder = codec(SparkFiles.get(name))
        for batch in text_slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = []
            for text, ids in zip(texts, coder.encode_column(batch.column("text"))):
                whole, decoded = text.encode(), coder.decode_bytes(ids)
                if decoded != whole:  # two pieces with one key
                    ids = coder.encode([text])[0]
                    decoded = coder.decode_bytes(ids)
                if decoded != whole:
                    raise ValueError("decoding did not restore the text")
                if digests:
                    decimal = ",".join(map(str, ids)).encode()
                    rows.append((len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(decoded).hexdigest()))
                else:
                    rows.append((len(ids), ids))
            counts, *rest = zip(*rows)
            names = ["ids_sha256", "decoded_sha256"] if digests else ["ids"]
            types = [pa.string()] * 2 if digests else [pa.list_(pa.int32())]
            columns = [pa.array(list(c), t) for c, t in zip(rest, types)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), *columns], [id_col, "n_tokens", *names])

    outputs = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>"
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        encode, f"`{id_col}` {id_type}, n_tokens long, {outputs}"
    )
