"""Token counts per section of a text, from one encoding of the whole text."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sources.tables import read_table


def section_token_counts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", counts_col: str = "section_tokens", section_end: str = "\n") -> DataFrame:
    """Append ``counts_col``: for each section its ``start``, ``end`` (code points) and ``n_tokens``.

    A text is encoded once, as a whole, so counts add up to the tokens a model
    would see.  Sections end after each ``section_end``.  Token character spans
    are joined to sections by interval; a token that crosses a boundary belongs
    to the section that holds most of its characters, the earlier one on a tie.

    ``tokenizer_file`` is a tokenizer definition in JSON, read here and sent to
    the tasks.  Null and empty texts have no sections.  Every row is kept and
    an existing ``counts_col`` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf("array<struct<start: long, end: long, n_tokens: long>>")
    def count(texts: pa.Array) -> pa.Array:
        tokenizer, n_bytes = _tokenizer(definition)
        n_sections, columns = [0], [np.zeros((3, 0), np.int64)]
        rows = texts.to_pylist()
        for k in range(0, len(rows), 64):
            part = [t or "" for t in rows[k : k + 64]]
            for text, spans in zip(part, token_spans(tokenizer, n_bytes, part)):
                bounds = section_bounds(text, section_end)
                tokens = np.bincount(token_sections(spans, bounds), minlength=len(bounds) - 1)[: len(bounds) - 1]
                n_sections.append(len(tokens))
                columns.append(np.stack([bounds[:-1], bounds[1:], tokens]))
        sections = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(columns, axis=1)], ["start", "end", "n_tokens"])
        return pa.ListArray.from_arrays(np.cumsum(n_sections, dtype=np.int32), sections)

    return docs.withColumn(counts_col, count(F.col(text_col).cast("string")))


_loaded: dict[str, tuple] = {}


def _tokenizer(definition: str) -> tuple:
    """One tokenizer per worker process, and the bytes of each of its tokens if these add up to any text, else None."""
    if definition not in _loaded:
        from tokenizers import Tokenizer

        # Spark runs a task on every core, so more threads in each would only compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _loaded.clear()
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        _loaded[definition] = tokenizer, _token_bytes(tokenizer, json.loads(definition))
    return _loaded[definition]


def _token_bytes(tokenizer, parts: dict) -> np.ndarray | None:
    from tokenizers.pre_tokenizers import ByteLevel

    split, model = parts.get("pre_tokenizer") or {}, parts["model"]
    plain = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and model.get("type") == "BPE"
    changed = [parts.get(k) for k in ("normalizer", "post_processor", "truncation", "padding")]
    changed += [model.get(k) for k in ("unk_token", "continuing_subword_prefix", "end_of_word_suffix")]
    # Added tokens that are not special are matched in texts, with white space around them if they say so.
    changed += [t for t in parts.get("added_tokens") or [] if not t["special"]]
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    if not plain or any(changed) or not set(ByteLevel.alphabet()) <= set(vocabulary):
        return None
    n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    # A byte-level token is written with one character for each of its bytes.
    n_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return n_bytes


def token_spans(tokenizer, n_bytes: np.ndarray | None, texts: list[str]) -> Iterator[np.ndarray]:
    """First and end character of every token of each text; a token with a part of a character spans all of it.

    Where the bytes of tokens add up to the text, its spans follow from them,
    which is faster than to have the tokenizer keep track of them.
    """
    if n_bytes is None:
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False):
            yield np.array(encoded.offsets, np.int64).reshape(-1, 2)
        return
    for text, encoded in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
        ends = np.cumsum(n_bytes[np.array(encoded.ids, np.int64)])
        begins = np.append(0, ends)[:-1]
        if not text.isascii():
            character = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80) - 1
            begins, ends = character[begins], character[ends - 1] + 1
        yield np.stack([begins, ends], axis=1)


def section_bounds(text: str, section_end: str = "\n") -> np.ndarray:
    """Start of every section, and the end of the text."""
    bounds, at = [0], text.find(section_end)
    while at >= 0:
        bounds.append(at + len(section_end))
        at = text.find(section_end, at + len(section_end))
    if bounds[-1] < len(text):
        bounds.append(len(text))
    return np.array(bounds)


def token_sections(spans: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The section that each token span belongs to: the one with most of its characters, or else the earliest."""
    last = len(bounds) - 2
    first = np.clip(np.searchsorted(bounds, spans[:, 0], "right") - 1, 0, max(last, 0))
    final = np.clip(np.searchsorted(bounds, spans[:, 1], "left") - 1, first, max(last, 0))
    best, most = first.copy(), np.full(len(spans), -1, np.int64)
    for step in range(int((final - first).max(initial=0)) + 1):
        section = np.minimum(first + step, final)
        held = np.minimum(spans[:, 1], bounds[section + 1]) - np.maximum(spans[:, 0], bounds[section]) if last >= 0 else most
        better = held > most
        best[better], most[better] = section[better], held[better]
    return best


def total_tokens(counts: str | Column) -> Column:
    """Tokens of a whole text, from its section counts."""
    return F.aggregate(counts, F.lit(0).cast("long"), lambda total, s: total + s["n_tokens"])


def tokens_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines, by the byte-level vocabulary in TOKENIZER_DIR."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = section_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", total_tokens("section_tokens").alias("n_tokens"), "section_tokens")
