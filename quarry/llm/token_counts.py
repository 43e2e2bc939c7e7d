"""Token counts without a shuffle of words."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from quarry.llm.batches import kept_in_worker, map_batches, map_texts, text_slices
from quarry.session import read_table

CACHED_WORDS = 500_000
ROW_SLICE_BYTES = 2 << 20
ENCODED = 64
CLOSED = r"(?s)^(?P<stem>.*[A-Za-z0-9])(?P<closing>[.,;:!?]+)$"


def frequent_lengths(tokenizer_json: str) -> dict[bytes, int]:
    """Lengths of the words that the vocabulary has whole: those frequent enough to earn a token.

    The table has at most as many entries as the vocabulary, whatever the data. The
    tokenizer itself gives each length.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    words = sorted({token.removesuffix("</w>") for token in tokenizer.get_vocab() if token.endswith("</w>")})
    words = [word for word in words if word.isascii() and not word.isspace() and word]
    forms = sorted({form for word in words for form in (word, word.capitalize())})
    lengths = map(len, tokenizer.encode_batch(forms, add_special_tokens=False))
    return {form.encode(): n for form, n in zip(forms, lengths, strict=True)}


class WordLengths:
    """Two tiers: the shared table of frequent words, then what this worker has encoded so far."""

    def __init__(self, tokenizer_json: str, frequent: dict[bytes, int]):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.frequent = frequent
        self.known = {b"": 0, **frequent}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        return self.measure(texts)[1]

    def measure(self, texts: list[str]) -> tuple[list[int], list[int]]:
        """Words between ASCII white space, and tokens, of each text."""
        # That white space always separates tokens here, so the words' tokens add up. Each
        # distinct word is looked up once for all texts.
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        found = words.indices.to_numpy()
        starts = split.offsets.to_numpy() - split.offsets[0].as_py()

        def total(values: np.ndarray) -> list[int]:
            return np.diff(np.concatenate([[0], np.cumsum(values[found])])[starts]).tolist()

        # White space at the ends of a text leaves empty words.
        return total(pc.binary_length(words.dictionary).to_numpy() > 0), total(self._look_up(words.dictionary))

    def _look_up(self, words: pa.Array) -> np.ndarray:
        # The step from a letter or digit to closing punctuation separates tokens, too.
        cut = pc.extract_regex(words, CLOSED)
        stems, closings = (pc.coalesce(pc.struct_field(cut, i), other) for i, other in enumerate([words, pa.scalar("", words.type)]))
        parts = pa.concat_arrays([stems, closings]).dictionary_encode()
        keys = parts.dictionary.cast(pa.large_binary()).to_pylist()
        fresh = [key for key in keys if key not in self.known]
        if len(self.known) + len(fresh) > CACHED_WORDS:
            self.known = {b"": 0, **self.frequent}
            fresh = [key for key in keys if key not in self.known]
        self._encode(sorted(fresh))
        lengths = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
        return lengths[parts.indices.to_numpy()].reshape(2, -1).sum(axis=0)

    def _encode(self, words: list[bytes]) -> None:
        # Many words make one text for the tokenizer; each token counts for the word it starts in.
        groups = [[word.decode() for word in words[i : i + ENCODED]] for i in range(0, len(words), ENCODED)]
        encoded = self.tokenizer.encode_batch([" ".join(group) for group in groups], add_special_tokens=False)
        lengths = []
        for group, tokens in zip(groups, encoded, strict=True):
            starts = np.cumsum([0, *(len(word) + 1 for word in group[:-1])])
            places = np.fromiter((start for start, _ in tokens.offsets), np.int64, len(tokens))
            lengths += np.bincount(np.searchsorted(starts, places, side="right") - 1, minlength=len(group)).tolist()
        self.known.update(zip(words, lengths, strict=True))


@kept_in_worker
def _lengths(tokenizer_json: str, table: bytes) -> WordLengths:
    words, lengths = table.split(b"\n", 1)[0].split(b" "), np.frombuffer(table.split(b"\n", 1)[1], np.uint8)
    return WordLengths(tokenizer_json, dict(zip(words, lengths.tolist(), strict=True)))


def _shared_lengths(docs: DataFrame, tokenizer_file: str) -> Broadcast:
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    frequent = {word: n for word, n in frequent_lengths(tokenizer_json).items() if n < 256 and len(word.split()) == 1}
    packed = b" ".join(frequent) + b"\n" + np.array(list(frequent.values()), np.uint8).tobytes()
    return docs.sparkSession.sparkContext.broadcast((tokenizer_json, packed))


def count_tokens(docs: DataFrame, tokenizer_file: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_bytes``, ``n_words`` and ``n_tokens`` of every whole text; a NULL text has none of them.

    For a tokenizer that drops white space. Each task looks words up in a broadcast table
    of frequent ones and encodes the others once per worker, so no word leaves its task.
    """
    shared = _shared_lengths(docs, tokenizer_file)

    def work(texts: list[str]) -> dict[str, object]:
        words, tokens = _lengths(*shared.value).measure(texts)
        return {
            "n_bytes": np.array([len(text.encode()) for text in texts], np.int64),
            "n_words": np.array(words, np.int64),
            "n_tokens": np.array(tokens, np.int64),
        }

    schema = "n_bytes long, n_words long, n_tokens long"
    return map_texts(docs, work, schema, id_column=id_column, text_column=text_column)


def with_token_counts(docs: DataFrame, tokenizer_file: str, *, text_column: str = "text") -> DataFrame:
    """Whole rows with their text's tokens: ``doc``, a struct of all columns, and ``n_tokens``."""
    shared = _shared_lengths(docs, tokenizer_file)
    rows = docs.select(F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in docs.columns]).alias("doc"))
    place = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(0).field(place), "")
            both = pa.RecordBatch.from_arrays([batch.column(0), texts], names=["doc", "text"])
            for part in text_slices(both, 1, ROW_SLICE_BYTES):
                _, tokens = _lengths(*shared.value).measure(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tokens, pa.int64())], names=["doc", "n_tokens"])

    return map_batches(rows, run, T.StructType([*rows.schema.fields, T.StructField("n_tokens", T.LongType())]))


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, context: int = 2048
) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))
