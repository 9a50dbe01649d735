"""Document quality from hashed n-gram likelihood ratios, on built-in functions only.

Words and word pairs are hashed into a fixed number of buckets. Two
multinomials over the buckets are counted: one over documents known to be good
(the trusted target), one over the whole corpus. A document's score is the mean
over its n-grams of log(target share / corpus share), so it does not depend on
length. Documents below a fixed score are rejected, as are those that fail the
base rules for very short or repetitive texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwise.llm.native import with_values, words_of

#: A power of two.
BUCKETS = 1 << 14
THRESHOLD = -0.1
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The windows in order of their text; those equal to a neighbour are the repeated ones.
_REPEATS = """
    transform(array(array_sort(transform(sequence(0, size(words) - 5),
        i -> struct(concat_ws(' ', slice(words, i + 1, 5)) AS w, i AS i)))),
      s -> array_sort(transform(
        filter(s, (x, k) -> (k > 0 AND s[greatest(k - 1, 0)].w = x.w) OR (k < size(s) - 1 AND s[least(k + 1, size(s) - 1)].w = x.w)),
        x -> x.i)))[0]
"""
_COVERED = "transform(array({}), r -> aggregate(r, named_struct('n', 0L, 'next', 0), (a, i) -> named_struct('n', a.n + i + 5 - greatest(i, a.next), 'next', i + 5)).n)[0]"


def base_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with hashes, pairs, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words added.

    n_repeat_words counts the words that lie in a five-word window found twice
    or more in the text, the first occurrence included.
    """
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    df = _with_grams(with_values(docs, words=words_of(F.col(text)), lines=lines))
    # A window is two pairs and a word.
    df = with_values(df, windows=F.expr("transform(slice(hashes, 5, size(hashes)), (h, i) -> xxhash64(pairs[i], pairs[i + 2], h))"))
    repeated = F.expr(f"if(size(array_distinct(windows)) = size(windows), 0L, {_COVERED.format(_REPEATS)})")
    return df.select(
        *[F.col(c) for c in docs.columns],
        "hashes",
        "pairs",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length(body) - F.char_length(F.regexp_replace(body, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
    )


def _with_grams(df: DataFrame) -> DataFrame:
    """``df`` with the hashes of all words and of all word pairs; each word is hashed once."""
    df = with_values(df, hashes=F.expr("transform(words, w -> xxhash64(w))"))
    return with_values(df, pairs=F.expr("transform(slice(hashes, 2, size(hashes)), (h, i) -> xxhash64(hashes[i], h))"))


def bucket_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with the array ``weights``: log(target share / corpus share) of each bucket.

    ``trusted`` holds the doc_id of documents known to be good. As many n-grams
    as there are buckets are added to the target, spread like the corpus, so
    that little evidence gives weights near 0.
    """
    trusted = trusted.where("doc_id is not null").select("doc_id").distinct().withColumn("good", F.lit(1))
    # A sort-merge join at every size: it spills, and splits hot keys.
    marked = docs.select("doc_id", "text").join(trusted.hint("merge"), "doc_id", "left")
    grams = _with_grams(with_values(marked.select("good", "text"), words=words_of(F.col("text"))))
    grams = grams.select("good", F.explode(F.concat("hashes", "pairs")).alias("gram"))
    counts = grams.select("good", F.expr(f"gram & {buckets - 1}").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n"), F.count("good").alias("t"))
    counts = docs.sparkSession.range(buckets).select(F.col("id").alias("bucket")).join(counts, "bucket", "left").na.fill(0)
    total = counts.agg(
        F.array_sort(F.collect_list(F.struct("bucket", "n", "t"))).alias("all"), F.sum("n").alias("sum_n"), F.sum("t").alias("sum_t")
    )
    # With q = n / sum_n, the weight is ln((t + buckets * q) / (sum_t + buckets)) - ln(q).
    weight = f"if(x.n = 0, 0D, ln((x.t * sum_n / greatest(x.n, 1) + {buckets}) / (sum_t + {buckets})))"
    return total.select(F.expr(f"transform(all, x -> cast({weight} as float))").alias("weights"))


def quality_verdicts(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with the base counts, base_failed, score and kept added.

    base_failed: fewer than 10 words, or more than 20 % of the words lie in
    repeated five-word windows. kept: not base_failed, and score >= threshold.
    A null or empty text has no words, fails the base rules and scores 0. With
    an empty ``trusted`` all scores are near 0. Repeated rows get equal
    verdicts. Columns of ``docs`` that have the names of added ones are replaced.
    """
    added = ["words", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept", "lines", "windows", "hashes", "pairs"]
    docs = docs.drop(*added)
    weights = bucket_weights(docs, trusted, buckets)
    df = base_counts(docs).withColumn("weights", weights.scalar())
    add = f"(s, g) -> s + weights[g & {buckets - 1}]"
    total = F.expr(f"aggregate(pairs, aggregate(hashes, 0D, {add}), {add}) / greatest(size(hashes) + size(pairs), 1)")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    df = df.select("*", failed.alias("base_failed"), total.alias("score"))
    return df.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)).drop("hashes", "pairs", "weights")
