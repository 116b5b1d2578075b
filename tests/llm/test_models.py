"""Near duplicates, mixing, token counts, page text and structure checks, on input made up here."""

import base64
import json
import random

import pytest
from pyspark.sql import functions as F

from staylake.llm import html_text, mixing, near_dups, secret_scan, token_counts, topics


def _words(draw, n):
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


def test_near_duplicates(spark):
    draw = random.Random(1)
    original, other = _words(draw, 400), _words(draw, 400)
    rows = [(10, " ".join(original)), (11, " ".join(original)), (5, " ".join(other)), (None, None), (7, ""), (8, "two words"), (9, "two words")]
    for i in range(20, 60):  # a family of edited copies: similar to the original, less so to each other
        copy = original[:]
        for at in draw.sample(range(400), 5):
            copy[at] = "edited%d" % draw.randint(0, 10**6)
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["class_id"], r["class_size"]) for r in near_dups.near_duplicate_classes(docs).collect()}
    assert len(got) == len(rows)
    assert {got[i] for i in (10, 11, *range(20, 60))} == {(10, 42)}
    assert got[5] == (5, 1) and got[None] == got[7] == (7, 2) and got[8] == got[9] == (8, 2)
    left = near_dups.one_per_class(docs)
    assert sorted(r["doc_id"] for r in left.collect() if r["doc_id"] is not None) == [5, 7, 8, 10]


def test_chains_of_edits_keep_every_link(spark):
    draw = random.Random(11)
    texts = []
    for _ in range(6):
        words = _words(draw, 120)
        for _ in range(40):  # each text is close to the one before, and unlike most others
            texts.append(" ".join(words))
            for at in draw.sample(range(120), 2):
                words[at] = _words(draw, 1)[0]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rarity = near_dups.shingle_rarity(docs)
    sides = [(f, near_dups.weights(f, n, rarity)) for f, n in near_dups.shingles([t.encode() for t in texts])]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and near_dups.weighted_jaccard(sides[i], sides[j]) >= near_dups.SIMILARITY:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert {r.doc_id: r.class_id for r in near_dups.near_duplicate_classes(docs).collect()} == dict(enumerate(label))


def test_mixing_meets_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * 50, draw.choice("aaab"), draw.choice(["en", "en", "de", None])) for i in range(4000)] + [(4001, None, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = mixing.mix_to_targets(docs, {"source": {"a": 0.5, "b": 0.5}}, share=0.3).where("kept").collect()
    share = sum(r["source"] == "b" for r in got) / len(got)
    assert abs(share - 0.5) < 0.06 and abs(len(got) - 1200) < 150
    assert mixing.mix_to_targets(docs.where("doc_id < 0")).count() == 0


def _rake(cells, wanted, sweeps=2000):
    """Plain proportional fitting: cells and targets as dicts."""
    fitted = {k: float(v) for k, v in cells.items()}
    for _ in range(sweeps):
        for at, want in wanted.items():
            for value in {k[at] for k in fitted}:
                reached = sum(v for k, v in fitted.items() if k[at] == value)
                fitted |= {k: v * want[value] / reached for k, v in fitted.items() if k[at] == value}
    return fitted


@pytest.mark.parametrize("given", [True, False])
def test_raking_equals_plain_fitting(spark, given):
    draw = random.Random(5)
    # nearly every source has one language, so that fitting takes many sweeps
    cells = {(f"s{i}", lang, t): draw.randint(500, 900) if i % 3 == n else draw.randint(1, 9) for i in range(9) for n, lang in enumerate(("de", "en", "fr")) for t in "xy" if draw.random() < 0.8}
    total = sum(cells.values())
    share = lambda at, power: {v: sum(n**power for k, n in cells.items() if k[at] == v) for v in {k[at] for k in cells}}
    if given:
        targets = {"source": {s: 1 / 9 for s in share(0, 1)}, "lang": {"de": 0.3, "en": 0.4, "fr": 0.3}}
        wanted = {0: {s: total / 9 for s in share(0, 1)}, 1: {k: v * total for k, v in targets["lang"].items()}}
    else:
        targets = None
        wanted = {at: {v: n * total / sum(share(at, 0.7).values()) for v, n in share(at, 0.7).items()} for at in range(3)}
    table = spark.createDataFrame([(*k, v) for k, v in cells.items()], "source string, lang string, topic string, tokens long")
    got = {tuple(r)[:3]: r["weight"] for r in mixing.rake(table, mixing.DIMS, targets).collect()}
    plain = _rake(cells, wanted)
    assert got.keys() == plain.keys() and all(abs(got[k] - plain[k]) < 1e-3 * total for k in plain)


def test_topics_part_texts_by_their_words(spark):
    draw = random.Random(8)
    subjects = ["harbour vessel anchor sailor captain cargo".split(), "oven flour butter recipe sugar pastry".split(), "violin concert melody orchestra piano choir".split()]
    rows = [(i, " ".join(draw.choices(subjects[i % 3], k=30) + draw.choices(["the", "and", "with"], k=30))) for i in range(150)]
    found = topics.with_topics(spark.createDataFrame([*rows, (150, None), (151, ""), (152, "12 + 3")], "doc_id long, text string"), topics=3)
    got = {r["doc_id"]: r["topic"] for r in found.collect()}
    groups = [{got[i] for i in range(k, 150, 3)} for k in range(3)]
    assert all(len(g) == 1 for g in groups) and len(set.union(*groups)) == 3
    assert {got[150], got[151], got[152]} == {topics.NO_TOPIC}


def test_topics_are_learnt_from_every_text(spark):
    subjects = ["harbour vessel anchor", "oven flour butter"]
    texts = spark.createDataFrame([(i, f"{subjects[i % 2]} {'x' * (i + 1)}") for i in range(8)], "doc_id long, text string")
    empty = spark.range(100, 2_000_100).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    got = {r["doc_id"]: r["topic"] for r in topics.with_topics(texts.unionByName(empty), topics=2, vocabulary=6).where("text is not null").collect()}
    assert len({got[i] for i in (0, 2, 4, 6)}) == len({got[i] for i in (1, 3, 5, 7)}) == 1 and got[0] != got[1]


@pytest.mark.parametrize("seed", range(3))
def test_piece_counts_equal_greedy_matching(seed):
    draw = random.Random(seed)
    pieces = {bytes(draw.choices(b"abc", k=draw.randint(1, 6))) for _ in range(40)} | {b"a", b"b"}
    counter = token_counts.PieceCounter(pieces)

    def greedy(word):
        n = at = 0
        while at < len(word):
            size = next((k for k in range(len(word) - at, 0, -1) if word[at : at + k] in pieces), 0)
            if not size:
                return 1
            at, n = at + size, n + 1
        return n

    for _ in range(3000):
        word = bytes(draw.choices(b"aabbbc", k=draw.randint(0, 14)))
        assert counter.count(word) == greedy(word), word


def test_main_text_of_held_out_layouts():
    draw = random.Random(9)
    texts = [" ".join(_words(draw, draw.randint(3, 40))).capitalize() + "." for _ in range(300)]
    model = html_text.train_page_model(["<p>" + "</p><p>".join(texts) + "</p>"])
    right = total = 0
    for _ in range(200):
        page = html_text.Page(html_text.compose_page(texts[:150], texts[150:], draw))
        chance = model.marginals(page)
        right += sum((chance[leaf] > 0.5) == bool(page.given[leaf]) for leaf in page.texts)
        total += len(page.texts)
    assert right / total > 0.95
    page = """<html><head><title>no</title></head><body><nav><a href="/">Home</a></nav><div id="cookie-notice">We use cookies.</div>
    <article><h1>A &amp; B</h1><p>First   <b>bold<br>text.<p>Second.</p><script>"</p>"</script></article>
    <section class="comments"><p>Nice post.</p></section><footer>&copy; us</footer>"""
    assert model.main_text(page) == "A & B\n\nFirst bold text.\n\nSecond."
    assert model.main_text("") == ""


@pytest.mark.parametrize("end", ["", "</head>", "<body>", "</head><body>"])
def test_head_ends_without_its_tags(end):
    head = "<head><meta charset=utf-8><title>T</title><noscript><iframe></iframe><div>no</div></noscript><script>if (a<b) c()</script>"
    assert [*html_text.Page(f"{head}{end}<article><p>Shown.</article>").texts.values()] == ["Shown."]
    assert [*html_text.Page(f"{head}{end}Shown.").texts.values()] == ["Shown."]


def test_structures_are_decoded():
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    # made-up keys and tokens
    token = f'{part({"alg": "HS256", "typ": "JWT"})}.{part({"sub": "made up"})}.c2lnbmF0dXJl'
    key = bytes([0x30, 28, 2, 1, 0, 4, 23]) + bytes(range(23))
    text = f"see {token} and {base64.b64encode(key).decode()} or {key.hex().upper()} not {base64.b64encode(b'x' * 30).decode()}"
    assert [k for k, _, _ in secret_scan.find_secrets(text)] == ["jwt", "der", "der"]
    assert not secret_scan.is_der_key(key[:-1]) and not secret_scan.is_signed_token(part([1]), part({}))


def test_keys_between_lines_of_other_text():
    # made-up keys
    der = base64.b64encode(bytes([0x30, 46, 2, 1, 0, 4, 41]) + bytes(range(41))).decode()
    long = base64.b64encode(bytes([0x30, 0x81, 141, 2, 1, 0, 4, 0x81, 135]) + bytes(range(135))).decode()
    ssh = base64.b64encode(b"\0\0\0\x0bssh-ed25519\0\0\0\x20" + bytes(range(32))).decode()
    wrapped = "\n".join(long[i : i + 64] for i in range(0, len(long), 64))
    for text, keys in (
        (f"key={der}\nhost=db", [("der", der)]),
        (f"the word\n{der}\nhost=db", [("der", der)]),
        (f"word\n{wrapped}\nhost name", [("der", wrapped)]),
        (f"ssh-ed25519 {ssh}\nssh-ed25519 {ssh}", [("ssh", ssh)] * 2),
    ):
        assert [(k, text[a:b]) for k, a, b in secret_scan.find_secrets(text)] == keys
    assert not secret_scan.find_secrets("\n".join(["word" * 16] * 9 + ["MIIB" * 16] * 9))
