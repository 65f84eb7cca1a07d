"""Small synthetic corpora for tests."""

import random

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it st ing ly wh".split(),
    "de": "sch ung keit ver ge ein ch st ber zu ü ä ö ß pf tz heit lich au en".split(),
    "fr": "eau oi ou è é ê ç ment que elle tion eux aux ier le la ré ai on".split(),
}

ODD_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's  they'll   I'D\n\n\n tabs\t\tand trailing   ",
    "<|endoftext|>before<|endoftext|> <|startoftext|> <s> </s> <unk> <0x41> <|ENDOFTEXT|>",
    "naïve Straße İstanbul ΟΔΟΣ é ́x ▁mark▁▁ ﬁ",
    "日本語のテキスト 😀👩‍👩‍👧 \U0010ffff \U00010940a Ᲊ �",
    "nul\x00byte \x1c\x1f \x85     　 end",
    "1234567890 3.14 ٣٤ ½",
    "a" * 5_000,
    " " * 70 + "x" + " " * 33,
    "=-" * 3_000,
]


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(f"{lang}{seed}")
    tokens, at_sentence_boundary = [], True
    for remaining in range(words, 0, -1):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        word = word.capitalize() if at_sentence_boundary else word
        at_sentence_boundary = remaining == 1 or rng.random() < 0.08
        tokens.append(word + "." * at_sentence_boundary)
    return " ".join(tokens)


def junk(seed: int, words: int) -> str:
    """Generate low-quality text. The seed selects symbols, all caps, a menu or repeated words."""
    clean_words = prose(seed, words).split()
    corrupted_variants = [
        [word + "#*$%&"[len(word) % 5] * 3 for word in clean_words],
        [f"{word.upper()}!!" for word in clean_words],
        [f"{word} |" for word in clean_words],
        [word for word in clean_words[: words // 6] for _ in range(6)],
    ]
    return " ".join(corrupted_variants[seed % 4])


def documents(spark, texts, *conflicting_columns):
    """Build a documents DataFrame with IDs from 0, plus extra columns to test name collisions."""
    docs_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    )
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in conflicting_columns)
    )


def write_dataset(data_dir, **tables):
    """Write each DataFrame as a Parquet table and return the dataset path."""
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
