"""Small test corpora. All texts and vectors are synthetic."""

import random

from ridecast.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"

# Internal and output column names used by the operators. Input columns may have the same names.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "variant",
    "node",
    "origin",
    "key",
    "size",
    "spans",
    "score",
    "kept",
    "cell",
    "length",
)

SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni mu ra shi yo".split(),
    "bb": "sch ber ung ein lich keit ach pf tz ver ü ö".split(),
    "cc": "при вет ст ов ни ко ра де ть ся ы ж".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words",
    "non breaking spaces \x1c stay",
    "é漢😀 " * 3,
]


def generate_text(seed, num_words, language="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    """Return the text with words randomly replaced, inserted or deleted."""
    rng, tokens = random.Random(seed), text.split(" ")
    for edit in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = [f"new{seed}x{edit}"] * rng.randint(
            0, 1
        )
    return " ".join(tokens)


def generate_texts_with_duplicates():
    """Generate exact and near duplicates, shared spans of varying length and context, and periodic, long and edge-case texts."""
    rng = random.Random(0)
    base = [generate_text(seed, 150) for seed in range(12)]
    shared_words = generate_text("common", 45).split(" ")
    excerpts = [
        " ".join(shared_words[rng.randint(0, 8) : rng.randint(24, 45)])
        for _ in range(80)
    ]
    return [
        *base,
        base[0],
        base[1].replace(" ", " \n\t"),
        *(apply_random_edits(base[2], seed, 3) for seed in range(10)),
        *(
            f"{generate_text(f'a{n}', n % 9)} {excerpt} {generate_text(f'b{n}', n % 7)}"
            for n, excerpt in enumerate(excerpts)
        ),
        *(
            f"{generate_text(f'c{n}', 30)} {generate_text(f'twice{n}', n)} {n} {generate_text(f'twice{n}', n)}"
            for n in (19, 20, 21, 60)
        ),
        *(
            pattern * repeats
            for pattern, repeats in [
                ("x", 200),
                ("y", 201),
                ("ab ", 400),
                ("so on ", 10),
                ("é", 150),
            ]
        ),
        " ".join(rng.choices("01", k=3000)),
        generate_text("long", 30_000) + " " + base[3],
        generate_text("cyrillic", 50, "cc") + " я",
        generate_text("cyrillic", 50, "cc") + " ю",
        *EDGE_CASE_TEXTS,
    ]


def table(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a repartitioned DataFrame with extra columns whose names conflict with those used by the operators."""
    df = create_local_dataframe(spark, rows, schema)
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).repartition(partitions)


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.toArrow().to_pylist()}


def assert_other_columns_preserved(rows, replaced=()):
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )
