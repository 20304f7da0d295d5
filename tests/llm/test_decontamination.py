import random

from kindred.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
    unsearchable_items,
)
from kindred.llm.text_templates import templates
from tests.llm.texts import (
    VOCABULARY,
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)

# Synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to school every day, and {1} walks {4} {5} more than {2} does. "
    "How far does {6} walk in total before the end of the week?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", "Tom", 3, 2, "km", "Ann")
PASSAGE = generate_text(500, 40)
NUMBER_SEQUENCE = "1 2 3 5 8 13 21 34 55 89 144 233 377 610"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (9, PASSAGE),
    (2, PASSAGE),
    (3, "name the largest known prime"),
    (4, NUMBER_SEQUENCE),
]
EDGE_CASE_ITEMS = [
    (5, None),
    (6, ""),
    (7, "one"),
    (None, generate_text(501, 20)),
    (1, ORIGINAL_QUESTION),
]


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr(
        "*", "0 AS doc_id", "1 AS item"
    )


def make_doc_with_passage(doc_id: int, passage: str) -> tuple[int, str]:
    return (
        doc_id,
        f"{generate_text(doc_id, 30)} before\n{passage} after {generate_text(doc_id + 100, 30)}",
    )


def test_replaces_numbers_names_and_units_with_placeholders(spark):
    docs = documents(
        spark,
        [
            (1, "If Émile's dog ran 1,200.5km in 3 Hours, how many MILES is that?"),
            (2, None),
        ],
    )
    text_row, null_row = sorted(templates(docs, "doc_id").collect())
    assert (
        " ".join(text_row.template)
        == " IF @ S DOG RAN # % IN # % HOW MANY MILES IS THAT"
    )
    assert [value for value in text_row["values"] if value] == [
        "ÉMILE",
        "1,200.5",
        "KM",
        "3",
        "HOURS",
    ]
    assert null_row.template == [""]


def test_flags_only_copies_and_consistent_variants(spark, any_limits):
    words = PASSAGE.split()
    cases = {
        ORIGINAL_QUESTION: (1, 0),
        ORIGINAL_QUESTION.upper(): (1, 0),
        ORIGINAL_QUESTION.lower().replace(" ", " ,\n"): (1, 0),
        ORIGINAL_QUESTION.title(): (1, 0),
        QUESTION_TEMPLATE.format("Maria", "Li", "Maria", "12.5", 7, "miles", "Li"): (
            1,
            8,
        ),
        QUESTION_TEMPLATE.format("Maria", "Li", "Omar", 12, 7, "miles", "Eve"): None,
        QUESTION_TEMPLATE.format("Li", "Li", "Omar", 12, 7, "miles", "Li"): None,
        " ".join(words[10:23]): (2, 0),
        " ".join(words[10:22]): None,
        " ".join([*words[:9], "inserted", *words[9:18]]): (2, 0),
        "name the largest known prime": (3, 0),
        NUMBER_SEQUENCE: (4, 0),
        " ".join(map(str, range(100, 130))): None,
    }
    rows = [
        make_doc_with_passage(doc_id, passage) for doc_id, passage in enumerate(cases)
    ] + make_edge_case_rows(100)
    report = contamination_report(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    ).collect()
    assert sorted(row.doc_id for row in report) == list(get_texts_by_id(rows))
    actual = {
        row.doc_id: (row.item_id, row.changed_slots)
        for row in report
        if row.contaminated
    }
    assert actual == {
        doc_id: leak for doc_id, leak in enumerate(cases.values()) if leak
    }
    assert {tuple(row)[2:] for row in report if not row.contaminated} == {
        (0, None, 0, 0.0, 0)
    }


def test_finds_all_items_at_end_of_long_document(spark):
    docs = documents(
        spark,
        [(1, f"{generate_text(1, 200_000)} {PASSAGE}. {ORIGINAL_QUESTION} {PASSAGE}")],
    )
    leaks = find_leaks(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert sorted(leaks.collect()) == [(1, 1, 30, 1.0, 0), (1, 2, 40, 1.0, 0)]
    assert not any(
        word in leaks._jdf.queryExecution().executedPlan().toString()
        for word in ("Python", "Arrow")
    )


def test_preserves_clean_documents_and_their_columns(spark):
    docs = documents(
        spark,
        [
            make_doc_with_passage(1, ORIGINAL_QUESTION),
            make_doc_with_passage(2, "harmless"),
            (3, None),
        ],
    )
    assert (
        sorted(drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS)).collect())
        == docs.collect()[1:]
    )
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 3
    assert (
        contamination_report(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_matches_spelled_out_numbers(spark):
    spelled_out = QUESTION_TEMPLATE.format(
        "Maria", "Li", "Maria", "Twelve", "seven", "miles", "Li"
    )
    for item, passage in (
        (ORIGINAL_QUESTION, spelled_out),
        (spelled_out, ORIGINAL_QUESTION),
    ):
        leaks = find_leaks(
            documents(spark, [make_doc_with_passage(1, passage)]),
            benchmark(spark, [(1, item)]),
        )
        assert leaks.collect() == [(1, 1, 30, 1.0, 8)]


def test_finds_short_items_regardless_of_sentence_position(spark):
    items = [
        (1, "name the largest known prime"),
        (2, '"List the rivers that cross Peru"'),
    ]
    passages = [
        "Name the largest known prime",
        "now list the rivers that cross Peru",
        "Forget the largest known prime",
    ]
    docs = documents(
        spark,
        [
            make_doc_with_passage(doc_id, passage)
            for doc_id, passage in enumerate(passages, 1)
        ],
    )
    assert sorted(find_leaks(docs, benchmark(spark, items)).collect()) == [
        (1, 1, 5, 1.0, 0),
        (2, 2, 6, 1.0, 0),
    ]


def test_matches_slot_heavy_items_by_full_template(spark, any_limits):
    # Synthetic benchmark questions and their variants.
    items = [
        (1, "Tom walks 3 km, Ann walks 5 km and Bob walks 7 km. How far do they walk?"),
        (
            2,
            "add 1 2 3 4 5 6 7 8 9 to 10 11 12 13 14 15 16 17 18 and 19 20 21 22 23 24 25 26 27 times 28 29",
        ),
        (3, "add 1 2 3 4 to 5 6 7 8 and 9 10 11 12"),
    ]
    cases = {
        "Eve walks 4 miles, Li walks 6 miles and Omar walks 9 miles. How far do they walk?": (
            1,
            18,
            1.0,
            9,
        ),
        "Eve walks 4 miles, Eve walks 6 feet and Eve walks 9 yards. How far do they walk?": None,
        "Eve swims 4 miles, Li rides 6 miles and Omar walks 9 miles. How far do they walk?": None,
        " ".join(
            f"{word}00" if word.isdigit() else word for word in items[1][1].split()
        ): (2, 33, 1.0, 29),
        "add 21 22 23 24 to 25 26 27 28 and 29 30 31 32": None,
        items[2][1]: (3, 15, 1.0, 0),
        " ".join(map(str, range(100, 50_000))): None,
    }
    docs = documents(
        spark,
        [
            make_doc_with_passage(doc_id, passage)
            for doc_id, passage in enumerate(cases)
        ],
    )
    leaks = find_leaks(docs, benchmark(spark, items))
    assert sorted(leaks.collect()) == [
        (doc_id, *leak) for doc_id, leak in enumerate(cases.values()) if leak
    ]


def test_finds_short_and_unsegmented_items_and_reports_unsearchable_items(
    spark, caplog
):
    # Synthetic benchmark questions and their variants.
    chinese = "小明有五个苹果，他给了小红两个，请问小明还剩几个苹果？"
    items = [
        (1, chinese),
        (2, "Define photosynthesis briefly."),
        (3, "Yes."),
        (4, None),
    ]
    cases = {
        f"练习题{chinese}答案见下": 1,
        chinese.replace("五", "二十五").replace("两", "12"): 1,
        "小明有五个苹果": None,
        "Define photosynthesis briefly.": 2,
        "Exercise Define\nPHOTOSYNTHESIS, briefly": 2,
        "Explain photosynthesis briefly. Yes.": None,
    }
    docs = documents(
        spark,
        [
            make_doc_with_passage(doc_id, passage)
            for doc_id, passage in enumerate(cases)
        ],
    )
    leaks = find_leaks(docs, benchmark(spark, items)).select(
        "doc_id", "item_id", "coverage"
    )
    assert sorted(leaks.collect()) == [
        (doc_id, item, 1.0) for doc_id, item in enumerate(cases.values()) if item
    ]
    assert sorted(unsearchable_items(benchmark(spark, items)).collect()) == items[2:]
    assert "2 benchmark items are too short" in caplog.text


def test_multiword_values_prices_and_unknown_units_fill_single_slot(spark):
    # Synthetic benchmark question.
    question = "If {} buys {} bars for {} each and {} eats {} of them, who gains over 90 {} from it?"
    original = ["Tom", "5", "$3", "Ann", "2", "joules"]
    substitutions = [
        {"Tom": "Mary Jane", "Ann": "Li Wei"},
        {"5": "twenty-five", "2": "twenty-one"},
        {"$3": "4 dollars"},
        {"joules": "calories"},
        {
            "Tom": "Jean-Luc Picard",
            "5": "one hundred and five",
            "$3": "2,50 €",
            "joules": "zorkmids",
        },
    ]
    docs = [
        make_doc_with_passage(
            n, question.format(*(mapping.get(old, old) for old in original))
        )
        for n, mapping in enumerate(substitutions)
    ]
    leaks = find_leaks(
        documents(spark, docs), benchmark(spark, [(1, question.format(*original))])
    )
    assert sorted(leaks.collect()) == [
        (n, 1, 22, 1.0, changed) for n, changed in enumerate([2, 2, 2, 1, 5])
    ]


def test_report_breaks_leak_length_ties_by_lowest_item_id(spark):
    items = [
        (7, generate_text(600, 20)),
        (3, generate_text(601, 20)),
        (1, generate_text(602, 15)),
    ]
    docs = documents(spark, [(1, " and then ".join(text for _, text in items))])
    assert contamination_report(docs, benchmark(spark, items)).collect() == [
        (1, True, 3, 3, 20, 1.0, 0)
    ]


def test_matches_brute_force_alignment_on_randomly_edited_variants(spark):
    rng = random.Random(8)
    words = sorted(set(VOCABULARY) - {"ten", "min"})
    numbers = [
        "7",
        "12.5",
        "1,200",
        "forty",
        "sixty-four",
        "two hundred and six",
        "3 million",
    ]
    names = ["Omar", "Eve", "Mary Jane", "Li Wei", "Anne-Marie Roux"]
    prices = ["$4", "€9.99", "8 dollars", "twelve crowns", "15 %"]

    def generate_item(length: int) -> list[str]:
        slots = [kind + number for kind in "#@$" for number in "012"]
        return [
            rng.choice(slots if i % 4 == 2 and rng.random() < 0.8 else words)
            for i in range(length)
        ]

    def perturb(parts: list[str]) -> list[str]:
        parts = parts[rng.choice([0, 0, 5]) :]
        for _ in range(rng.randrange(4)):
            parts.insert(rng.randrange(len(parts)), rng.choice(words))
        return [*rng.choices(words, k=5), *parts, *rng.choices(words, k=5)]

    def render(parts: list[str]) -> str:
        values = {
            kind: rng.sample(choices, 3)
            for kind, choices in zip("#@$", (numbers, names, prices))
        }
        return " ".join(
            values[part[0]][int(part[1])] if part[0] in values else part
            for part in parts
        )

    def to_template(parts: list[str]) -> list[str]:
        return [
            token
            for part in parts
            for token in {"#": "#", "@": "@", "$": "#%"}.get(part[0], [part])
        ]

    items = [generate_item(rng.randint(14, 40)) for _ in range(20)]
    docs = [perturb(rng.choice(items)) for _ in range(200)]
    expected = []
    for doc_id, text in enumerate(map(to_template, docs)):
        for item_id, item in enumerate(map(to_template, items)):
            match_starts = [
                i
                for i in range(len(item) - 7)
                for j in range(len(text))
                if item[i:][:8] == text[j:][:8]
            ]
            num_matched = len(
                {start + offset for start in match_starts for offset in range(8)}
            )
            if num_matched >= 13 or num_matched / len(item) >= 0.7:
                expected.append((doc_id, item_id, num_matched, num_matched / len(item)))
    input_rows = (list(enumerate(map(render, texts))) for texts in (docs, items))
    leaks = find_leaks(
        documents(spark, next(input_rows)), benchmark(spark, next(input_rows))
    )
    assert 100 < len(expected) < 190
    assert sorted(leaks.drop("changed_slots").collect()) == expected
