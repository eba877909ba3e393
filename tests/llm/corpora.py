"""Small synthetic corpora for testing edge cases."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = "doc version row identity facts computed removed kept n_words n_tokens size score key items slot".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "one two\tthree",
    "One  two three ",
    "12 345 !!!",
    "naïve café crème   日本語のテキスト 🌱🌱 \x00 \x1c\x85 end",
    "it's we'll they've I'M 'd  \n\n  indented   \n",
    "before<|endoftext|>after <|endoftext|><|endoftext|> <|endoftext",
    "a" * 700,
    "ab" * 301,
    "é" * 150,
    "again and " * 90,
]


def random_words(rng: random.Random, count: int) -> list[str]:
    syllables = "an ber cor dé el fin gor hü ix Jo ka lum".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = random_words(
            rng, rng.randint(0, 2)
        )
    return words


def make_edge_case_rows(seed: int = 1) -> Rows:
    """Generate exact duplicates, near-duplicates, near-duplicate chains, shared passages and a long document.

    IDs are shuffled and include null, negative, duplicate and very large values.
    """
    rng = random.Random(seed)
    originals = [random_words(rng, rng.randint(3, 200)) for _ in range(40)]
    shared_passage = random_words(rng, 60)
    shared_line = random_words(rng, 9)
    word_lists = originals + rng.choices(originals, k=15)
    word_lists += [
        apply_random_edits(rng, rng.choice(originals), rng.randint(1, 6))
        for _ in range(80)
    ]
    word_lists += [
        random_words(rng, 30)
        + shared_passage[rng.randrange(20) :]
        + random_words(rng, 10)
        for _ in range(12)
    ]
    word_lists += [
        random_words(rng, 25) + shared_line + random_words(rng, 25) for _ in range(60)
    ]
    word_lists.append(random_words(rng, 150))
    for _ in range(15):
        word_lists.append(apply_random_edits(rng, word_lists[-1], 2))
    word_lists.append(
        random_words(rng, 40_000)
        + shared_passage
        + random_words(rng, 40_000)
        + originals[0]
    )
    texts = [" ".join(words) for words in word_lists] + [
        "\n".join(originals[1]),
        " ".join(originals[2]).upper(),
    ]
    texts += 2 * EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += [
        rows[0],
        rows[5],
        rows[5],
        (2**40, texts[3]),
        (None, texts[4]),
        (None, None),
    ]
    rows += [(rows[6][0], " ".join(random_words(rng, 50)))]
    rng.shuffle(rows)
    return rows


def documents(spark: SparkSession, rows: Rows, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with an all-null column and extra columns to test name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {
        name: lit("extra") for name in [*COLLIDING_COLUMNS, "odd.name"]
    } | {"source": lit(None).cast("string")}
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def assert_extra_columns_preserved(result: DataFrame, *replaced_columns: str) -> None:
    """Assert that column names are unique and the extra columns, except ``replaced_columns``, are still strings."""
    assert len(set(result.columns)) == len(result.columns)
    dtypes = dict(result.dtypes)
    assert {
        name for name in [*COLLIDING_COLUMNS, "odd.name"] if dtypes[name] != "string"
    } == set(replaced_columns)
