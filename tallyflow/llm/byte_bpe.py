"""Byte-level BPE implemented in SQL: each Spark task runs DuckDB queries over its partition.

Each word is expanded to one row per byte, along with the preceding token. A recursive query joins
these pairs to the merge table and merges each word's leftmost lowest-rank pair, until no mergeable
pairs remain. Decoding joins token ids to their bytes and concatenates them in order. Token ids
match those of the tiktoken library.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.arrays import (
    to_list_array,
    chunk_by_size,
    lengths_to_offsets,
    parent_indices,
)
from tallyflow.llm.documents import split_batches, spread, select_texts
from tallyflow.llm.shared import PortableBroadcast
from tallyflow.llm.token_cache import TokenCache
from tallyflow.llm.words import to_byte_buffer

# Pre-tokenization pattern of the public byte-level vocabularies. Merges stay within one match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, the version tiktoken uses. tiktoken treats them as
# punctuation, as it does the placeholder, a code point that will never be assigned.
_NEWER_CHARACTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4"
    "\ua7dd\ua7e2\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959"
    "\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    "\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    "\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    "\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    "\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
_PLACEHOLDER_CHAR = "\uffff"

# A token's id is its rank. Packing rank and position into one number makes `min` pick the leftmost.
_MERGE_PAIRS_SQL = """
WITH RECURSIVE parts(word, start, stop, previous, token, settled) AS (
    SELECT word, start, start + 1, previous, token, false FROM word_bytes
    UNION ALL (
        WITH chosen AS (
            SELECT word, min((merges.token::BIGINT << 32) + start) AS choice,
                   arg_min(stop, (merges.token::BIGINT << 32) + start) AS stop
            FROM parts JOIN merges ON merges.head = parts.previous AND merges.tail = parts.token
            GROUP BY word
        ),
        best AS (
            SELECT word, stop, (choice >> 32)::INT AS token, (choice & 4294967295)::INT AS seam
            FROM chosen
        )
        SELECT word, part.start,
               if(part.stop = seam, best.stop, part.stop),
               if(part.start = best.stop, best.token, part.previous),
               if(part.stop = seam, best.token, part.token),
               seam IS NULL
        FROM parts part LEFT JOIN best USING (word)
        WHERE NOT part.settled AND part.start IS DISTINCT FROM seam
    )
)
SELECT word, token FROM parts WHERE settled ORDER BY start
"""

# EFBFBD is U+FFFD, the replacement character. An ordered list is faster than ordered `string_agg`.
_CONCATENATE_TOKENS_SQL = """
SELECT text, unhex(array_to_string(list(coalesce(hex, 'EFBFBD') ORDER BY position), '')) AS bytes
FROM text_tokens LEFT JOIN spellings USING (token)
GROUP BY text
"""

_DATABASE_SETTINGS = {
    "threads": 1,
    "temp_directory": "",
    # The cardinality of a recursive CTE can't be estimated, so run the joins in the order written.
    "disabled_optimizers": "join_order,build_side_probe_side",
}
_IDS = pa.list_(pa.int32())
_QUERY_ROWS = 2**18
_WINDOW_BYTES = 128
_WINDOW_STRIDE = 96


class Vocabulary(NamedTuple):
    """A BPE vocabulary: token ranks, all valid pair merges and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    merges: pa.Table
    pattern: str


def load_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a file with one base64 token and its rank per line. Executors don't need the file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is no byte-level vocabulary: some byte has no token")
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    columns = np.array(merges, dtype=np.int32).reshape(-1, 3).T
    return Vocabulary(
        ranks, pa.table(list(columns), names=["head", "tail", "token"]), pattern
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row of `docs`, including duplicates, and return `doc_id` and token `ids`.

    Null or empty text produces no ids, and there are no special tokens. If `round_trip` is set, the
    same task also decodes the ids into the binary column `decoded`.
    """
    vocab_broadcast = PortableBroadcast(docs.sparkSession, vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_Codec(vocab_broadcast.value)) as codec:
            cache = TokenCache()
            for batch in split_batches(batches, 2**21):
                words = split_texts(batch["text"], vocab_broadcast.value.pattern)
                ids = cache.encode(words, codec.encode_words)
                decoded = {"decoded": codec.decode(ids)} if round_trip else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": ids, **decoded}
                )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return spread(select_texts(docs)).mapInArrow(encode_partition, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the token `ids` of each row and return `doc_id` and the binary column `decoded`.

    A null list decodes to empty bytes. A null or out-of-vocabulary id decodes to U+FFFD.
    """
    vocab_broadcast = PortableBroadcast(encoded.sparkSession, vocabulary)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_Codec(vocab_broadcast.value)) as codec:
            for batch in batches:
                decoded = codec.decode(batch["ids"])
                yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_partition, "doc_id long, decoded binary")


def split_texts(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Return the matches of `pattern` in each text, using Unicode 16 character classes."""
    word_regex = regex.compile(pattern)
    newer_class = f"[{_NEWER_CHARACTERS}]"

    def split(text: str, has_newer_chars: bool) -> list[str]:
        if not has_newer_chars:
            # By default, the GIL is released and reacquired for every match.
            return word_regex.findall(text, concurrent=False)
        matches = word_regex.finditer(regex.sub(newer_class, _PLACEHOLDER_CHAR, text))
        return [text[match.start() : match.end()] for match in matches]

    words = map(
        split,
        texts.to_pylist(),
        pc.match_substring_regex(texts, newer_class).to_pylist(),
    )
    return pa.array(words, pa.list_(pa.string()), size=len(texts))


class _Codec:
    """Per-task BPE codec, backed by in-process DuckDB tables of merges and token bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ranks = vocabulary.ranks
        self._spellings = pa.array(ranks.keys(), pa.binary())
        self._tokens = np.fromiter(ranks.values(), np.int32)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._database = duckdb.connect(config=_DATABASE_SETTINGS)
        self._database.from_arrow(vocabulary.merges).create("merges")
        hex_lookup = {"token": self._tokens, "hex": [token.hex() for token in ranks]}
        self._database.from_arrow(pa.table(hex_lookup)).create("spellings")

    def close(self) -> None:
        self._database.close()

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. Words already in the vocabulary skip merging."""
        word_bytes = words.cast(pa.binary())
        vocab_indices = pc.index_in(word_bytes, self._spellings)
        is_token = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        is_long = ~is_token & (pc.binary_length(word_bytes).to_numpy() > _WINDOW_BYTES)
        tokens = self._tokens[vocab_indices.drop_null().to_numpy()]
        ids_by_category = [
            to_list_array(tokens, np.arange(len(tokens) + 1)),
            self._merge(word_bytes.filter(~is_token & ~is_long)),
            self._merge_long(word_bytes.filter(is_long).to_pylist()),
        ]
        order = np.argsort(is_long.astype(int) - is_token, kind="stable")
        return pa.concat_arrays(ids_by_category).take(np.argsort(order))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        decoded = [b""] * len(ids)
        for start, stop in chunk_by_size(lengths, _QUERY_ROWS):
            tokens = ids[start:stop].flatten()
            columns = {
                "text": (start + parent_indices(lengths[start:stop])).astype(np.int32),
                "position": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
            self._database.register("text_tokens", pa.table(columns))
            for text_index, content in self._database.execute(
                _CONCATENATE_TOKENS_SQL
            ).fetchall():
                decoded[text_index] = content
        return pa.array(decoded, pa.binary())

    def _merge(self, words: pa.BinaryArray) -> pa.ListArray:
        """Apply BPE merges until no mergeable pairs remain, and return each word's token ids."""
        merged = [pa.array([], _IDS)]
        for start, stop in chunk_by_size(
            pc.binary_length(words).to_numpy(), _QUERY_ROWS
        ):
            content, offsets = to_byte_buffer(words[start:stop])
            tokens = self._byte_tokens[content]
            previous = np.roll(tokens, 1)
            previous[offsets[:-1]] = -1
            columns = {
                "word": parent_indices(np.diff(offsets)).astype(np.int32),
                "start": np.arange(len(tokens), dtype=np.int32),
                "previous": previous,
                "token": tokens,
            }
            self._database.register("word_bytes", pa.table(columns))
            result = self._database.execute(_MERGE_PAIRS_SQL).fetchnumpy()
            merged.append(
                to_list_array(
                    result["token"], lengths_to_offsets(np.bincount(result["word"]))
                )
            )
        return pa.concat_arrays(merged)

    def _merge_long(self, words: list[bytes]) -> pa.ListArray:
        windows = list(
            {word[start:stop] for word in words for start, stop in _windows(word)}
        )
        cache = dict(
            zip(windows, self._merge(pa.array(windows, pa.binary())).to_pylist())
        )
        return pa.array([self._stitch(word, cache) for word in words], _IDS)

    def _stitch(self, word: bytes, cache: dict[bytes, list[int]]) -> list[int]:
        """Encode a long word by combining the tokens of its overlapping windows.

        Applying one merge per step would take quadratic time. However, a token sequence is a word's
        encoding if and only if each adjacent pair is the encoding of its own bytes, so two windows
        can be spliced where they have the same token at the same offset. If there is no such token,
        as in a repeating pattern, the window is re-encoded from progressively earlier tokens.
        """
        tokens: list[int] = []
        offsets = [0]

        def try_splice(start: int, stop: int) -> bool:
            if word[start:stop] not in cache:
                cache[word[start:stop]] = self._merge(pa.array([word[start:stop]]))[
                    0
                ].as_py()
            window = cache[word[start:stop]]
            window_offsets = list(
                accumulate((self._sizes[token] for token in window), initial=start)
            )
            for i, (offset, token) in enumerate(zip(window_offsets, window)):
                pos = bisect_left(offsets, offset)
                if (
                    offset == 0
                    or tokens[pos : pos + 1] == [token]
                    and offsets[pos] == offset
                ):
                    tokens[pos:], offsets[pos:] = window[i:], window_offsets[i:]
                    return True
            return False

        for start, stop in _windows(word):
            lookback = 1
            while not try_splice(start, stop):
                lookback *= 2
                start = offsets[max(len(tokens) - lookback, 0)]
        return tokens


def _windows(word: bytes) -> Iterator[tuple[int, int]]:
    starts = range(0, len(word) - _WINDOW_BYTES + _WINDOW_STRIDE, _WINDOW_STRIDE)
    return ((start, start + _WINDOW_BYTES) for start in starts)
