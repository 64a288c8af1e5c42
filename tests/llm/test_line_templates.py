"""Lines that should go or stay, in made-up documents."""

import random
import re

from strata.llm.line_templates import ALIKE, DEPTH, drop_template_lines


def _rows():
    """Made-up documents: unique prose, exact boilerplate, and lines with fields."""
    dice = random.Random(12)

    def prose(n):
        return " ".join("".join(dice.choice("abcdefghij") for _ in range(6)) for _ in range(n))

    rows = []
    for i in range(60):
        lines = [prose(dice.randint(1, 14)) for _ in range(dice.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(0, "All rights reserved by the owner of this page")
        if i % 4 == 0:
            lines.append(f"Page {i} of {i + 9} printed on day {i}")
        if i % 5 == 0:
            lines.insert(1, f"Posted in general by {prose(1)} and read often by our many readers today")
        if i in (1, 2):
            lines.append("Only two documents have this very line")
        rows.append((i, "\n".join(lines), "x"))
    rows += [(70, None, "x"), (71, "", "x"), (72, "\n\n \n", "x"), (73, "\n".join(["The same line again and again"] * 3000), "x")]
    return rows


def test_boilerplate_goes_and_prose_stays(spark):
    rows = _rows()
    got = {r.doc_id: r for r in drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string, places string")).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        gone = [x for x in lines if re.match(r"All rights|Page \d|Posted in general", x)]
        assert got[i].kept_text == "\n".join(x for x in lines if x not in gone)
        assert (got[i].n_lines, got[i].n_dropped) == (sum(bool(x.strip()) for x in lines), len(gone))


def test_lines_of_a_template_agree_with_its_founder(spark):
    dice = random.Random(3)
    base = [["head", "of", "line", *[f"w{dice.choice('abcde')}" for _ in range(7)]] for _ in range(6)]
    rows = []
    for i in range(80):
        words = list(dice.choice(base))
        for _ in range(dice.randint(0, 5)):
            words[dice.randrange(DEPTH, 10)] = "u" + "".join(dice.choice("abcdefghij") for _ in range(8))
        rows.append((i, " ".join(words)))
    gone = {r.doc_id for r in drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.n_dropped}
    for i, text in rows:
        friends = sum(sum(x == y for x, y in zip(text.split(), other.split(), strict=True)) >= ALIKE * 10 - 1e-9 for _, other in rows)
        if text.split() in base:
            assert i in gone or friends < 3
        if friends == 1:
            assert i not in gone


def test_short_lines_go_when_enough_documents_have_them(spark):
    """Made-up pages: one- and two-word lines in three or in two documents."""
    texts = ["Menu\nfirst own\nRead more\nPage 1", "Menu\nsecond\nRead more\nPage 27", "Menu\nRead more\nRead less\nPage 3", "Read less\nMore", "More\nMore"]
    got = drop_template_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept_text for r in got} == {0: "first own", 1: "second", 2: "Read less", 3: texts[3], 4: texts[4]}


def test_empty_table(spark):
    assert drop_template_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
