"""Small made-up document rows with the odd cases every text operator must take."""

ROWS = [
    (1, "The quick brown fox jumps over the lazy dog and runs home again today."),
    (2, "the QUICK brown fox jumps over the lazy dog and runs home again today."),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, "one two three four five one two three four five one two three four five"),
    (7, "line one here\nline one here\n\n\nline two\r\nline two\nline one here "),
    (8, "Élan vital, c'est déjà vu — naïve 漢字 text with emoji 😀 and | pipes | # and $ money & more <b>"),
    (9, "word"),
    (10, "a\x0bb\x0cc d e"),
    (11, "long " * 3000 + "tail"),
    (12, "The quick brown fox jumps over the lazy dog and runs home again today."),
]


def documents(spark, rows=None):
    """The rows as documents, with an extra column whose name clashes with results."""
    rows = ROWS if rows is None else rows
    return spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, n_words string")
