"""Exam results from cleaned marks: every student's mean and place in each term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.text import trim_text
from feedlens.operators.lookup import join_frequent
from feedlens.sources.tables import read_table

#: Marks outside this range are errors.
LOWEST, HIGHEST = 0, 100


def _falling(total: Column, n: Column) -> Column:
    """A value by which exact means ``total / n`` sort from high to low; equal means, and no others, have the same one.

    The whole part and 62 binary places tell any two fractions apart whose ``n`` is below 2^31.
    """
    digits, left = [F.call_function("div", total, n)], total % n
    for _ in range(2):
        shifted = F.shiftleft(left, 31)
        digits.append(F.call_function("div", shifted, n))
        left = shifted % n
    return F.struct(*((-d).alias(f"d{i}") for i, d in enumerate(digits)))


def student_results(marks: DataFrame) -> DataFrame:
    """Means and places from ``mark_id, student_id, subject, mark, term``; missing and impossible marks are set aside.

    Students with equal means share a place and the next one is skipped. Places are
    counted over the distinct means of a term, which are few however many
    students there are.
    """
    valid = marks.where(F.col("mark").between(LOWEST, HIGHEST)).dropDuplicates(["mark_id"])
    by_subject = valid.groupBy("student_id", "term", F.lower(trim_text("subject")).alias("subject")).agg(
        F.sum("mark").alias("total"), F.count("*").alias("n")
    )
    best_first = F.struct(_falling(F.col("total"), F.col("n")), "subject")
    students = by_subject.groupBy("student_id", "term").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n_marks"), F.min_by("subject", best_first).alias("best_subject")
    )
    students = students.withColumn("result", F.struct("term", _falling(F.col("total"), F.col("n_marks")).alias("mean")))
    results = students.groupBy("result").agg(F.count("*").alias("n"))
    term = Window.partitionBy("result.term")
    ahead = F.sum("n").over(term.orderBy("result.mean").rowsBetween(Window.unboundedPreceding, -1))
    places = results.select("result", "n", (F.coalesce(ahead, F.lit(0)) + 1).alias("rank"), F.sum("n").over(term).alias("n_students"))
    return join_frequent(students, places, "result", "n").select(
        "student_id", "term", "n_marks", (F.col("total") / F.col("n_marks")).alias("mean_mark"), "rank", "n_students", "best_subject"
    )


def term_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every student's results per term and their place among all students of the term."""
    return student_results(read_table(spark, base_dir, "marks"))


# The same job in DuckDB SQL over the same table, for tests.

TERM_RESULTS_SQL = r"""
WITH m AS (SELECT DISTINCT mark_id, student_id, term, mark, lower(regexp_replace(subject, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS subject
           FROM marks WHERE mark BETWEEN 0 AND 100),
s AS (SELECT student_id, term, subject, avg(mark) AS mean FROM m GROUP BY ALL),
b AS (SELECT student_id, term, first(subject ORDER BY round(mean, 9) DESC, subject) AS best_subject FROM s GROUP BY ALL),
r AS (SELECT student_id, term, count(*)::BIGINT AS n_marks, sum(mark)::BIGINT / count(*) AS mean_mark FROM m GROUP BY ALL)
SELECT student_id, term, n_marks, mean_mark, rank() OVER (PARTITION BY term ORDER BY round(mean_mark, 9) DESC) AS rank,
       count(*) OVER (PARTITION BY term) AS n_students, best_subject
FROM r JOIN b USING (student_id, term)"""
