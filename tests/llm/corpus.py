"""Small tables for the tests of text operators; all texts are made up."""

ODD_TEXTS = [None, "", " \n\t", "One.", "one.", "ONE.", "é É", "日本語 の テキスト", "a\x00b", "<|endoftext|> 's", "x" * 40_000, "word " * 9_000, "l1\nl2\n\nl3"]


def documents(spark, texts=ODD_TEXTS, **columns):
    """One row per text, plus a repeated row and columns with the names operators use inside."""
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 2}" if i % 3 else None, len(text or ""), "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, host string"
    )


def empty(spark):
    return documents(spark).where("false")


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
