"""Small tables for the corpus tests.  All texts, ids and keys are made up."""

from pyspark.sql import Row

#: Null, empty, blank and very long texts, ties and repeated texts.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "One two", "a b c d e f g h", "a b c d e f g h", "x " * 5000, "é Ünï 中文 words. And, more!",
    "line one\nline one\n\nline two\r\nline one", "tab\tand\x0bvertical\x0cfeed", "naïve K and İ stay",
]


def documents(spark, texts, first_id=0):
    """A documents table with extra columns whose names the operators use themselves."""
    rows = [Row(doc_id=first_id + i, text=t, score=1.0, fp=i, words="w", kept=None, id=-i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, fp long, words string, kept boolean, id long")
