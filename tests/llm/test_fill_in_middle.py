"""Fill-in-the-middle texts: cuts against plain splitting, and exact round trips."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlake.llm.fill_in_middle import LineCounts, chunk_ends, fill_in_middle, line_cuts, original_text, rearranged_documents


def expected(doc_id, text):
    """Lines, form, prefix length, middle length and output, from the definition."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    first, second, _, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_and_round_trip(spark):
    rng = random.Random(2)
    lines = ["", "é" * 40, "plain words", "😀 <P", "S> <", "x" * 900] + ["".join(rng.choices("abc déf", k=50)) for _ in range(40)]
    texts = ["\n".join(rng.choices(lines, k=rng.choice([1, 3, 60, 900]))) + rng.choice(["", "\n"]) for _ in range(150)]
    texts += [None, "", "\n", "\n\n", "a <M> b\nc", "no line end", "\n".join(rng.choices(lines, k=60_000)), texts[0], texts[0] + "more"]
    rows = [(k, t, "x", 3) for k, t in enumerate(texts)]
    done = fill_in_middle(spark.createDataFrame(rows + [rows[0]], "doc_id long, text string, form string, cut int"))
    found = done.withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")
    assert fill_in_middle(done.select("doc_id", F.col("output").alias("text")).limit(0)).collect() == []


def test_other_rates_and_marks(spark):
    frame = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("one\ntwo\nthree\n").alias("text"))
    marks = ("[prefix]", "[suffix]", "[middle]")
    with pytest.raises(ValueError):
        fill_in_middle(frame, marks=("<<", "<S", "M"))
    done = fill_in_middle(frame, percent=30, suffix_first_percent=0, marks=("\x01", "\x02", "\x03"))
    forms = {r.form: r["count"] for r in done.groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 60 < forms["psm"] < 180
    assert done.where(original_text(F.col("output"), F.col("form"), ("\x01", "\x02", "\x03")) != "one\ntwo\nthree\n").count() == 0
    named = fill_in_middle(frame, marks=marks)
    assert named.where(original_text(F.col("output"), F.col("form"), marks) != "one\ntwo\nthree\n").count() == 0


def test_chunks_are_shared_by_copies_and_forgotten_in_time():
    rng = random.Random(5)
    text = "\n".join("".join(rng.choices("abcdef ghij", k=60)) for _ in range(2000))
    data = text.encode()
    ends = chunk_ends(np.frombuffer(data + data, np.uint8), np.array([0, len(data), 2 * len(data)]))
    assert (ends[ends > len(data)] - len(data)).tolist() == ends[ends <= len(data)].tolist() and len(ends) > 40
    draws = np.array([[17, 900]] * 3)
    roomy, tight = LineCounts(), LineCounts(cache_bytes=5000)
    texts = pa.array([text, "new start\n" + text, text])
    assert line_cuts(texts, draws, roomy).tolist() == line_cuts(texts, draws, tight).tolist()
    # A changed start costs one or two chunks, not all of them.
    assert len(roomy.known) <= len(ends) // 2 + 2 and tight.held <= 5000 + len(data)


def test_checksums_over_a_folder(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = rearranged_documents(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *cuts, output = expected(r.doc_id, texts[r.doc_id])
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == cuts
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(texts[r.doc_id] or ""))
