"""Small test corpora. All texts are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "north": ["ka", "ri", "to", "nen", "su", "mä", "lo", "hi", "vak", "yt"],
    "south": ["cio", "ñe", "bra", "gu", "es", "dol", "que", "pa", "zo", "il"],
    "east": ["шо", "ка", "ви", "ду", "рен", "мо", "ля", "ст", "пи", "же"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "No break space and\x1cseparators\x00 ÄÖÜ İ 😀 é",
    "12 + 34 = 46 ### <|endoftext|>",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "x" * 70_000,
]


def generate_text(seed, num_words=120, lang="north"):
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


# Exceeds the chunk size that tasks use to process text.
LONG_TEXT = generate_text("long", 200_000)


def split_words(text, lower=True):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def make_documents_df(spark, texts, lang="north", source="web"):
    return spark.createDataFrame(
        [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
