"""Comments on activity days, and what their readers marked as toxic in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnline.operators.relational import with_column_once

SPACE = r" \t\n\r"  # what separates words; every other character belongs to one

# Words that have ended before a marked stretch m of a text starts, and words that start before it ends.
BEFORE = rf"regexp_count(left(text, int(m.start_char + 1)), r'[^{SPACE}]+[{SPACE}]')"
UP_TO = rf"regexp_count(left(text, int(least(m.end_char, char_length(text)))), r'[^{SPACE}]+')"
# The numbers of the words between these two are those that the stretch touches.
TOUCHED = f"""IF(m.start_char < char_length(text), slice(sequence({BEFORE}, {UP_TO}), 1, {UP_TO} - {BEFORE}), array())"""


def toxic_span_truth(comments: DataFrame, marks: DataFrame) -> DataFrame:
    """The words that more than half of a comment's readers marked, with the share of readers who did.

    A comment whose readers agree on no word has one row without a word; one without readers has none. A
    mark that covers no character still tells that its reader has read the comment.

    Marks become word numbers reader by reader, and only counts per word are gathered, so a comment with
    very many readers is worked on by many tasks.
    """
    covers = F.expr("start_char >= 0 AND end_char > start_char")
    readers = marks.groupBy("comment_id", "reader_id").agg(
        F.collect_set(F.when(covers, F.struct("start_char", "end_char"))).alias("spans")
    )
    # Number -1 stands for the reader as such.
    words = F.expr(f"array_union(array(-1), coalesce(flatten(transform(spans, m -> {TOUCHED})), array()))")
    counts = (
        readers.join(comments.select("comment_id", "text"), "comment_id")
        .select("comment_id", F.explode(words).alias("word_offset"))
        .groupBy("comment_id", "word_offset")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agreed = counts.groupBy("comment_id").agg(
        F.max(F.when(F.col("word_offset") < 0, F.col("n"))).alias("readers"),
        F.collect_list(F.when(F.col("word_offset") >= 0, F.struct("word_offset", "n"))).alias("marked"),
    )
    toxic = agreed.select("comment_id", "readers", F.expr("filter(marked, w -> 2 * w.n > readers)").alias("toxic"))
    texts = toxic.join(comments.select("comment_id", "text"), "comment_id")
    split = with_column_once(texts, "words", F.expr(rf"filter(split(text, r'[{SPACE}]+'), w -> w != '')"))
    return split.select("comment_id", "readers", "words", F.explode_outer("toxic").alias("t")).select(
        "comment_id",
        F.col("t.word_offset").alias("word_offset"),
        F.expr("get(words, t.word_offset)").alias("word"),
        (F.col("t.n") / F.col("readers")).alias("reader_share"),
    )
