"""Tests for detecting verbatim and modified benchmark items. All questions are synthetic."""

import pytest

from tabpodium.llm.decontamination import find_leaks
from tests.llm.samples import make_edge_case_texts, make_prose

SHARING_TEMPLATE = (
    "{a} has {x} apples and gives {y} of them to {b}. Later {b} walks {z} {unit} to return all "
    "{y} apples to {a}. How many apples does {a} have when {pronoun} gets home?"
)
TEMPLATE_VALUES = {
    "a": "John",
    "b": "Mary",
    "x": 12,
    "y": 5,
    "z": 3,
    "unit": "km",
    "pronoun": "he",
}
ALTERNATE_VALUES = {
    "a": "Ana Lima",
    "b": "Wei",
    "x": "1,200",
    "y": "forty",
    "z": 2.5,
    "unit": "miles",
}
QUESTION = SHARING_TEMPLATE.format(**TEMPLATE_VALUES)
DEBTS_TEMPLATE = (
    "{} owes {} money, {} owes {} money, and {} owes {} money, so who should pay first?"
)
SPEED_TEMPLATE = "A train covers {} km in {} hours without any stop on the way. What is its average speed?"
AREA_TEMPLATE = "A garden is {} m long and {} m wide, with a fence all around it. What is the area inside?"
RELAY_TEMPLATE = (
    "{} hands a parcel over to {}, who mails it on to {}, who leaves it with {}, "
    "until it is fetched by {} and finally opened by {}"
)
WALK_TEMPLATE = "{} walks {} in {} hours. What is {} speed?"
RACE_TEMPLATE = "{} ran {} in {} minutes and {} ran {} in {} minutes. Who was faster?"
LOANS_TEMPLATE = "{} lent {} $5, {} paid {} $5, {} gave {} $5. Who lost?"
MEAN_TEMPLATE = "Find the mean of {} kg, {} kg, {} kg, {} kg, {} kg."
FIGURES = " ".join(f"{n} km" for n in range(40, 50))
STOCK_PHRASE = "which of the following statements is true about"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, QUESTION),
    (3, DEBTS_TEMPLATE.format("Ann", "Bob", "Bob", "Cy", "Cy", "Ann")),
    (4, "Why is the evening sky so red?"),
    (5, "What is love?"),
    (6, None),
    (7, "小明有五个苹果，他给了小红两个，请问他还剩几个苹果？"),
    (8, " ".join(f"{n} kg" for n in range(10))),
    (9, SPEED_TEMPLATE.format(60, 2)),
    (10, AREA_TEMPLATE.format(4, 4)),
    (11, RELAY_TEMPLATE.format("Ann", "Bob", "Ann", "Bob", "Ann", "Bob")),
    (12, RELAY_TEMPLATE.format("Ann", "Bob", "Cy", "Di", "Ed", "Flo")),
    (13, WALK_TEMPLATE.format("Tom", "5 km", 2, "his")),
    (14, RACE_TEMPLATE.format("Tom", "5 km", 30, "Mary", "8 km", 45)),
    (15, "What is 15% of 80 dollars?"),
    (16, "Convert 3 hours 20 minutes into seconds."),
    (17, MEAN_TEMPLATE.format(12, 15, 11, 19, 14)),
    (18, LOANS_TEMPLATE.format("Ann", "Bob", "Bob", "Cy", "Cy", "Ann")),
    (19, LOANS_TEMPLATE.format("Ann", "Bob", "Cy", "Di", "Ed", "Flo")),
    (20, "2 m, 4 m, 8 m"),
    *((n, f"{STOCK_PHRASE} {make_prose(n, 20, 'bb')}") for n in range(100, 150)),
]
CONTAMINATED_CASES = {
    "verbatim": (QUESTION, 1, False),
    "in capitals": (QUESTION.upper().replace(" ", "\n"), 1, False),
    "without punctuation": (
        QUESTION.lower().replace(".", "").replace("?", ""),
        1,
        False,
    ),
    "thirteen words of it": (" ".join(QUESTION.split()[5:18]), 1, False),
    "with other values": (
        SHARING_TEMPLATE.format(**ALTERNATE_VALUES, pronoun="she"),
        1,
        True,
    ),
    "with an inserted word": (
        " ".join(QUESTION.split()[:18]).replace("them", "them all"),
        1,
        False,
    ),
    "renamed consistently": (
        DEBTS_TEMPLATE.format("Di", "Ed", "Ed", "Flo", "Flo", "Di"),
        3,
        True,
    ),
    "with two numbers that are equal by chance": (SPEED_TEMPLATE.format(3, 3), 9, True),
    "without the item's chance equality": (AREA_TEMPLATE.format(9, 7), 10, True),
    "the first item of a template": (
        RELAY_TEMPLATE.format(*["Gus", "Hal"] * 3),
        11,
        True,
    ),
    "a later item of it": (
        RELAY_TEMPLATE.format("Gus", "Hal", "Ivy", "Jo", "Kim", "Lu"),
        12,
        True,
    ),
    "the same with other names": (
        RELAY_TEMPLATE.format("Lu", "Kim", "Jo", "Ivy", "Hal", "Gus"),
        12,
        True,
    ),
    "a later item verbatim": (
        RELAY_TEMPLATE.format("Ann", "Bob", "Cy", "Di", "Ed", "Flo"),
        12,
        False,
    ),
    "a short item": ("why is the evening sky so red", 4, False),
    "without spaces": ("小明有五个苹果,他给了小红两个,请问他还剩几个苹果", 7, False),
    "after a stock phrase": (BENCHMARK_ITEMS[-1][1], 149, False),
    "starting with quantities": (
        WALK_TEMPLATE.format("Ann", "9 miles", 3, "her"),
        13,
        True,
    ),
    "full of quantities": (
        RACE_TEMPLATE.format("Ana Lima", "3 miles", 20, "Wei", "7 miles", 50),
        14,
        True,
    ),
    "a short item of quantities": ("What is 20% of 35 euros?", 15, True),
    "a whole item with one fixed word": (
        "Convert 2 weeks 4 days into hours.",
        16,
        True,
    ),
    "ending in a list of figures": (MEAN_TEMPLATE.format(31, 37, 33, 39, 32), 17, True),
    "a later item of a dense template": (
        LOANS_TEMPLATE.format("Gus", "Hal", "Ivy", "Jo", "Kim", "Lu"),
        19,
        True,
    ),
    "a table of figures verbatim": (" ".join(f"{n} kg" for n in range(10)), 8, False),
    "verbatim before a table of figures": (f"{QUESTION} {FIGURES}", 1, False),
}
CLEAN_CASES = {
    "renamed inconsistently": DEBTS_TEMPLATE.format(
        "Di", "Ed", "Flo", "Gus", "Hal", "Ivy"
    ),
    "like no item of its template": RELAY_TEMPLATE.format(
        "Gus", "Gus", "Hal", "Hal", "Ivy", "Ivy"
    ),
    "twelve words of it": " ".join(QUESTION.split()[5:17]),
    "a stock phrase": STOCK_PHRASE,
    "a tiny item": "What is love?",
    "another table of figures": " ".join(f"{n} km" for n in range(20, 30)),
    "a stock phrase before a table": f"{STOCK_PHRASE} {FIGURES}",
    "one shared word before a table": f"stages of {FIGURES}",
    "a table that starts like an item": f"0 kg 1 kg 2 kg 3 kg {FIGURES}",
    "the quantities without the question": "Ann walks 9 miles in 3 hours. What a day!",
    "like no item of its dense template": LOANS_TEMPLATE.format(
        "Gus", "Gus", "Hal", "Hal", "Ivy", "Ivy"
    ),
}


@pytest.fixture(scope="module")
def leaks(table, documents):
    passages = {
        name: case[0] for name, case in CONTAMINATED_CASES.items()
    } | CLEAN_CASES
    case_names = dict(enumerate(passages, start=100))
    texts = {
        n: f"{make_prose(n, 5000)} {passages[name]} {make_prose(0, 9)}"
        for n, name in case_names.items()
    }
    leaks_df = find_leaks(
        documents(make_edge_case_texts() | texts),
        table(BENCHMARK_ITEMS, "item_id long, text string"),
    )
    return [(case_names.get(row.doc_id), row) for row in leaks_df.collect()]


@pytest.mark.parametrize("name", CONTAMINATED_CASES)
def test_reports_each_leak_once_at_its_start_offset(leaks, name):
    (leak,) = [row for case, row in leaks if case == name]
    assert (leak.start, leak.item_id, leak.reparameterised) == (
        5000,
        *CONTAMINATED_CASES[name][1:],
    )


def test_clean_documents_are_not_flagged(leaks):
    assert {name for name, _ in leaks} <= CONTAMINATED_CASES.keys()
