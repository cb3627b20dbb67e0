"""Related questions against a comparison of all pairs."""

import math
import random
import re
from collections import defaultdict
from pathlib import Path

from forumlens.operators.related import related_questions
from forumlens.schemas import QUESTIONS
from forumlens.session import shared_root


def phrases_of(rows):
    """The word pairs of each question id."""
    held = defaultdict(set)
    for number, *texts in rows:
        held[number]
        for text in texts:
            words = [w.lower() for w in re.findall(r"[^\W_]+", re.sub("<[^>]*>", " ", text or ""))]
            held[number].update(zip(words, words[1:]))
    return held


def all_similarities(held, wanted):
    """For each wanted question its similarity to every other that shares a phrase."""
    having = defaultdict(list)
    for number, phrases in held.items():
        for phrase in phrases:
            having[phrase].append(number)
    weight = {phrase: math.log(len(held) / len(numbers)) for phrase, numbers in having.items()}
    total = {number: math.fsum(weight[p] for p in phrases) for number, phrases in held.items()}
    for number in wanted:
        common = defaultdict(float)
        for phrase in held[number]:
            for other in having[phrase]:
                common[other] += weight[phrase]
        common.pop(number, None)
        yield number, {o: c / (total[number] + total[o] - c) for o, c in common.items() if c > 0}


def check(rows, held, wanted):
    """Compare rows with the best ones, and return the share of questions served well."""
    listed = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.question_id, r.position)):
        listed[row.question_id].append(row)
    good = 0
    for number, similar in all_similarities(held, wanted):
        found = listed.get(number, [])
        assert [r.position for r in found] == list(range(1, len(found) + 1))
        assert len({r.related_id for r in found} - {number}) == len(found) <= 10
        assert all(math.isclose(r.similarity, similar[r.related_id], rel_tol=1e-9) for r in found)
        assert [r.similarity for r in found] == sorted((r.similarity for r in found), reverse=True)
        best = sum(sorted(similar.values(), reverse=True)[:10])
        good += sum(r.similarity for r in found) >= 0.9 * best - 1e-12
    return good / len(wanted)


def test_related_questions_of_a_small_forum(spark):
    texts = [
        (1, "Parse a date", "<p>How to parse a date</p>"),
        (1, "Parse a date", "<p>How to parse a date</p>"),
        (1, "PARSE a date quickly", None),
        (2, None, "how<br>to parse A DATE"),
        (3, "Draw a chart", "<a href='parse a date'>chart</a>"),
        (4, "draw", "a chart"),
        (5, None, None),
        (6, "", "<p>"),
        (7, "É_è 1", "é È 1 < 2"),
        (8, "é è", "draw a"),
    ]
    questions = spark.createDataFrame([(n, None, None, None, 0, t, b) for n, t, b in texts], QUESTIONS)
    rows = related_questions(questions).collect()
    held = phrases_of(texts)
    assert check(rows, held, sorted(held)) == 1
    assert {(r.question_id, r.related_id) for r in rows if r.position == 1} >= {(1, 2), (2, 1), (4, 3)}
    assert related_questions(questions.limit(0)).count() == 0


def test_related_questions_keep_little_on_disk(spark):
    # Made-up questions: words drawn at random.
    draw = random.Random(1)
    words = [f"word{n}" for n in range(60)]
    texts = [(n, "", " ".join(draw.choices(words, k=100))) for n in range(3000)]
    questions = spark.createDataFrame([(n, None, None, None, 0, t, b) for n, t, b in texts], QUESTIONS)
    folder = Path(shared_root(spark).removeprefix("file:"))

    def stored():
        return sum(path.stat().st_size for path in folder.rglob("*") if path.is_file())

    before = stored()
    assert related_questions(questions).count() == 30_000
    held = sum(map(len, phrases_of(texts).values()))
    assert stored() - before < 16 * held, (stored() - before) / held
