"""Character models against plainly counted ones, and on texts of made-up languages."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tempest.llm import language

SYLLABLES = {"north": "ska fjo rd el var ken ulf".split(), "south": "ma ria lo co sta vi ne".split(), "far": "чта ре ко ша ль".split()}


def invented(draw, name, words):
    """A text in one of the made-up languages."""
    return " ".join("".join(draw.choice(SYLLABLES[name]) for _ in range(draw.randrange(1, 4))) for _ in range(words))


def plain_bits(texts, scored, discounts, letters):
    """Bits of ``scored`` by an interpolated Kneser-Ney model counted from ``texts`` with dictionaries."""

    def runs(text):
        padded = "   " + " ".join("".join(c.lower() if c.isalpha() else " " for c in text).split()) + " "
        return [padded[k - 3 : k + 1] for k in range(3, len(padded))]

    counts = {4: Counter(run for text in texts for run in runs(text))}
    for order in (3, 2, 1):
        counts[order] = Counter(run[1:] for run in counts[order + 1])
    follow = defaultdict(list)
    for order, own in counts.items():
        for run, n in own.items():
            follow[order, run[:-1]].append(n)
    total = 0.0
    for run in runs(scored):
        chance = 1 / (letters + 1)
        for order in range(1, 5):
            own, after = run[4 - order :], follow[order, run[4 - order : 3]]
            if after:
                d = discounts[order - 1]
                chance = (max(counts[order][own] - d, 0) + d * len(after) * chance) / sum(after)
        total -= np.log2(chance)
    return total / len(runs(scored))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(11)
    rows = [(invented(draw, name, draw.randrange(5, 60)), name) for _ in range(300) for name in SYLLABLES]
    models = language.learn_languages(spark.createDataFrame(rows + [("skaska", None), (None, "north")], "text string, lang string"))
    assert models.languages == ["far", "north", "south"]
    fresh = [(k, invented(draw, name, 12), name, 1.0) for k, name in enumerate(list(SYLLABLES) * 60)]
    fresh += [(900, None, None, 1.0), (901, " 12 !?", None, 1.0), (902, "", None, 1.0), (903, "ᚠᚢᚦᚨᚱᚲ " * 9, None, 1.0)]
    found = language.identify_languages(spark.createDataFrame(fresh, "doc_id long, text string, lang string, bits_before double"), models).collect()
    assert all(r["language"] == r["lang"] and r["score"] > 0.9 for r in found if r["doc_id"] < 900)
    assert sum(r["rejected"] for r in found if r["doc_id"] < 900) <= 9
    assert [r["language"] for r in found if r["doc_id"] in (900, 901, 902)] == [None] * 3
    assert [r["rejected"] for r in found if r["doc_id"] == 903] == [True]


def test_bits_equal_plain_counts(spark):
    draw = random.Random(12)
    texts = [invented(draw, "south", 20) + draw.choice(["", ". ", " 7"]) for _ in range(80)]
    models = language.learn_languages(spark.createDataFrame([(t, "south") for t in texts], "text string, lang string"))
    scored = invented(draw, "south", 30) + " xq"
    bits, _ = models.entropies([scored, ""])
    assert bits[0, 0] == pytest.approx(plain_bits(texts, scored, models.discounts, models.letters))


def test_known_runs_are_not_looked_up_again(spark, monkeypatch):
    draw = random.Random(15)
    rows = [(invented(draw, name, 20), name) for name in SYLLABLES for _ in range(20)]
    models = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts, looked_up, plain = [text for text, _ in rows], [], language.LanguageModels.log_chances

    def counted(self, runs, number):
        looked_up.append(len(runs))
        return plain(self, runs, number)

    monkeypatch.setattr(language.LanguageModels, "log_chances", counted)
    first, _ = models.entropies(texts)
    met = sum(looked_up)
    again, _ = models.entropies(texts)
    assert (first == again).all() and sum(looked_up) < met * 1.1
    # Runs that find no place are looked up each time.
    monkeypatch.setattr(language, "REMEMBERED", 24)
    del models.remembered
    assert all((models.entropies(texts)[0] == first).all() for _ in range(2))


def test_every_text_counts_for_the_limits(spark):
    draw = random.Random(13)
    texts = [invented(draw, "south", 20) for _ in range(6_000)]
    # One text in a hundred is in another spelling, more than rejection may leave out.
    odd = [invented(draw, "north", 20) for _ in range(60)]
    rows = spark.createDataFrame([(t, "south") for t in texts + odd], "text string, lang string")
    models = language.learn_languages(rows)
    found = language.identify_languages(rows, models).collect()
    assert sum(r["rejected"] for r in found) <= 30


def test_runs_of_rare_characters_are_counted_alike():
    runs, _ = language.letter_runs(["ab ab", "чта b"])
    rare, _ = language.letter_runs(["ab ab", "чта b", "𐐨𐐩"])

    def counted(runs):
        data, number = language._different_runs(runs)
        return {data[k : k + 4]: n for k, n in zip(range(0, len(data), 4), number.tolist())}

    assert counted(runs) == Counter("".join(map(chr, run)) for run in runs.tolist())
    assert counted(rare) == Counter("".join(map(chr, run)) for run in rare.tolist())


def test_nothing_learned_and_long_texts(spark, no_docs, monkeypatch):
    models = language.learn_languages(no_docs)
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [r["language"] for r in language.identify_languages(docs, models).collect()] == [None]
    monkeypatch.setattr(language, "PIECE", 7)
    pieces = list(language.in_pieces(["abcdefghij", None, "", "klm", "n"]))
    assert pieces == [([0], ["abcdefg"]), ([0, 3, 4], ["hij", "klm", "n"])]


def test_all_models_share_their_shuffles(spark):
    draw = random.Random(14)
    rows = spark.createDataFrame([(invented(draw, name, 20), name) for name in SYLLABLES for _ in range(40)], "text string, lang string")
    context = spark.sparkContext
    context.setJobGroup("shared-shuffles", "learning")
    try:
        language.learn_languages(rows)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    jobs = [status.getJobInfo(job) for job in status.getJobIdsForGroup("shared-shuffles")]
    # Each job has one stage that returns its result; any other writes a shuffle, with files for every task.
    stages = {stage for job in jobs for stage in job.stageIds}
    assert len(stages) <= 100
