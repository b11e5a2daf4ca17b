"""Small test corpora. All text is synthetic."""

import random
from collections import defaultdict

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "nu", "ro", "se"],
    "bb": ["sch", "ung", "ver", "öt", "zw", "ich", "pf"],
    "cc": ["жи", "ра", "но", "ст", "ве", "ду", "лю"],
}


def make_prose(seed, num_words, language="aa"):
    """Generate random words with occasional line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice("         \n") for word in words).strip()


def make_edge_case_texts():
    """Build a corpus with nulls, blanks, Unicode, extreme IDs, duplicates, overlaps and long texts."""
    passage = make_prose("passage", 150)
    long_text = make_prose("long", 30_000)
    return {
        -(2**63): f"{make_prose(1, 20)}\n{passage}",
        -5: None,
        0: "",
        1: " \t\n\r\v\f ",
        2: "one",
        3: "Straße İstanbul ΟΔΟΣ 中文没有空格 🙂 é a b ▁ x\x00y <|endoftext|> </s> ",
        4: passage,
        5: passage.upper(),
        6: f"  {passage}\r\n\n",
        7: passage,
        8: long_text,
        9: long_text + "!",
        10: long_text,
        11: "echo " * 300,
        12: "echo " * 40,
        13: None,
        2**63 - 1: f"{make_prose(2, 70)} {passage[200:700]} {make_prose(3, 5)}",
    }


def make_skewed_texts(num_docs=900):
    """Build a skewed corpus: a third duplicate one text and another third use it as a prefix."""
    shared_text = make_prose("common", 60)
    factories = [
        lambda i: shared_text,
        lambda i: f"{shared_text}\n{make_prose(i, 3)}",
        lambda i: make_prose(i, 40),
    ]
    ids = random.Random(0).sample(range(10 * num_docs), num_docs)
    return {doc_id: factories[index % 3](doc_id) for index, doc_id in enumerate(ids)}


def assert_valid_packing(chunks, capacity):
    """Assert that sequences are contiguous from offset 0 and within capacity; return their count."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
