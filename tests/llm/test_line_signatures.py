import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.prose import documents, generate_text
from vendaval.llm import line_dedup
from vendaval.llm.line_matching import rebatch_by_bucket
from vendaval.llm.simhash import sample_ngrams, compute_simhashes
from vendaval.llm.spelling import Alphabet, split_lines


def test_line_signature_plan_has_no_higher_order_functions(spark):
    signatures_df = line_dedup._compute_line_signatures(
        documents(spark, [(1, generate_text(20, 1))]), line_dedup.LineSimilarityConfig()
    )
    assert (
        "lambdafunction"
        not in signatures_df._jdf.queryExecution().analyzed().toString()
    )


def test_line_normalization_matches_spark_regex(spark):
    # Random synthetic text with UTF-8 characters of one to four bytes.
    rng = random.Random(1)
    characters = "ab7 _-\n\r\0é×́²語。 \U00020000\U0001f600\U00031350"
    texts = [
        None,
        *("".join(rng.choices(characters, k=length % 40)) for length in range(300)),
    ]
    word_pattern = F.lit(r"[\p{L}\p{M}\p{N}]+")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    normalized = F.transform(
        lines,
        lambda line: F.array_join(F.regexp_extract_all(line, word_pattern, 0), " "),
    )
    expected = [
        doc_lines
        for _, doc_lines in sorted(
            documents(spark, [*enumerate(texts)]).select("doc_id", normalized).collect()
        )
    ]
    raw_lines, line_counts = split_lines(pa.array(texts))
    assert line_counts.tolist() == [len(doc_lines) for doc_lines in expected]
    assert Alphabet.of(spark).spell(raw_lines).to_pylist() == [
        line for doc_lines in expected for line in doc_lines
    ]


def test_ngram_samples_and_simhashes_match_spark_sql_hashes(spark):
    texts = [
        "a",
        "é語",
        "ab " * 300,
        *(generate_text(count, count) for count in (2, 9, 14, 80, 900)),
    ]
    sized_df = documents(spark, [*enumerate(texts)]).selectExpr(
        "text", "explode(array(8, 2, 4, 7)) AS size"
    )
    padded_df = sized_df.selectExpr(
        "*", "binary(space(size div 2) || text || space(size div 2)) AS data"
    )
    ngrams_expr = "transform(sequence(1, length(data) - size + 1), start -> hash(substring(data, start, size)))"
    sampled_df = padded_df.selectExpr(
        "*", f"slice(sort_array(array_distinct({ngrams_expr})), 1, 63) AS sample"
    )
    rows = sampled_df.selectExpr(
        "*", "transform(sample, gram -> xxhash64(gram)) AS hashes"
    ).collect()
    samples = sample_ngrams(
        pa.array([row.text for row in rows]), np.array([row.size for row in rows])
    )
    assert samples.to_pylist() == [row.sample for row in rows]
    assert compute_simhashes(samples).view(np.uint64).tolist() == [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in row.hashes) > len(row.hashes)
        )
        for row in rows
    ]


def test_rebatching_keeps_each_bucket_in_one_batch():
    buckets_per_batch = [[1, 1], [1], [1, 2, 3], [3, 3], [4]]
    batches = (
        pa.record_batch({"bucket": ids, "spelling": ["word"] * len(ids)})
        for ids in buckets_per_batch
    )
    assert [batch["bucket"].to_pylist() for batch in rebatch_by_bucket(batches)] == [
        [1, 1, 1, 1, 2],
        [3, 3, 3, 4],
    ]
