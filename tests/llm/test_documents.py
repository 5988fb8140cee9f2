"""Near-duplicates, leaks, languages, quality, URL rules, secrets and likelihoods on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridspark.llm import components, decontamination, language, lm_scores, quality, secrets, simhash, url_rules
from gridspark.llm.gru import Gru
from gridspark.session import cut_lineage
from tests.test_plans import plan_text

DOCS = "doc_id long, text string, lang string, source string, component_id string"


def documents(spark, texts, lang=None):
    return spark.createDataFrame([(k, t, lang, None, "clash") for k, t in enumerate(texts)], DOCS)


def words(draw, n, letters="abcdefg"):
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 6))) for _ in range(n))


def test_links_are_all_pairs_within_the_distance_once(spark):
    draw = random.Random(1)
    values = [draw.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        value = draw.choice(values)
        for bit in draw.sample(range(64), draw.randint(1, 5)):
            value ^= 1 << bit
        values.append(value)
    signed = sorted({v - (1 << 64 if v >> 63 else 0) for v in [*values, 0]})
    prints = spark.createDataFrame([(v,) for v in signed + signed[:9]], "fingerprint long")
    for distance in (2, 4, 5):
        found = [tuple(r) for r in simhash.links(prints, distance).collect()]
        near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
        assert sorted(found) == near


def test_fingerprint_variants_are_not_broadcast(spark):
    links = simhash.links(spark.range(500).selectExpr("xxhash64(id) fingerprint"))
    links.collect()
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_groups_are_named_without_broadcasts(spark, monkeypatch):
    plans = []

    def watched(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(simhash, "cut_lineage", watched)
    monkeypatch.setattr(components, "cut_lineage", watched)
    groups = simhash.near_duplicates(documents(spark, ["one two", "One two", "three", None]))
    groups.collect()
    plans.append(groups._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 4
    assert not any("Broadcast" in p for p in plans)


def slow_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[k : k + 4]) for k in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicate_groups(spark):
    draw = random.Random(2)
    long = words(draw, 400).split()
    texts = [None, "", " \n", "One two", "one  TWO", "É x", "é x", words(draw, 50), *[" ".join([*long[:k], "new", *long[k + 1 :]]) for k in range(0, 400, 40)]]
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert prints == {k: slow_fingerprint(t) for k, t in enumerate(texts)}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    pairs = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(500, 400), (400, 500), (7, 7)]
    rows = components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    wanted = {k: 0 for k in range(31)} | {k: 100 for k in range(100, 140)} | {400: 400, 500: 400}
    assert {r.node: r.component for r in rows} == wanted and len(rows) == len(wanted)


def test_contained_items_equal_brute_force(spark):
    draw = random.Random(3)
    items = [words(draw, n) for n in (5, 9, 20, 40, 40)] + [None, "", "too short"]
    texts = [None, "", items[0], words(draw, 3000)]
    for _ in range(60):
        item = draw.choice(items[:5]).split()
        for _ in range(draw.randint(0, 2)):
            item[draw.randrange(len(item))] = "changed"
        texts.append(f"{words(draw, 30)}\n{' '.join(item).upper()}! {words(draw, draw.choice([0, 500]))}")
    shingles = lambda t: {tuple(w[k : k + 5]) for w in [re.findall(r"[a-z]+", (t or "").lower())] for k in range(len(w) - 4)}
    wanted = {(d, i): len(shingles(t) & s) / len(s) for i, x in enumerate(items) if (s := shingles(x)) for d, t in enumerate(texts) if len(shingles(t) & s) >= 0.8 * len(s)}
    table = spark.createDataFrame(list(enumerate(items)) * 2, "item_id long, text string")
    rows = decontamination.contained_items(documents(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id): pytest.approx(r.containment) for r in rows} == wanted and len(rows) == len(wanted)
    assert decontamination.contained_items(documents(spark, texts), table.limit(0)).count() == 0


def test_short_items_are_found_as_whole_sequences(spark):
    items = spark.createDataFrame([(1, "Paris, France"), (2, "...")], "item_id long, text string")
    texts = ["In paris france won.", "France, Paris", "paris", "Paris? France!"]
    assert {(r.doc_id, r.item_id, r.containment) for r in decontamination.contained_items(documents(spark, texts), items).collect()} == {(0, 1, 1.0), (3, 1, 1.0)}


def test_language_mixtures(spark):
    draw = random.Random(4)
    texts = [(words(draw, 60, "abcde"), "one") for _ in range(20)] + [(words(draw, 60, "vwxyz"), "two") for _ in range(20)]
    table = spark.createDataFrame([*texts, (None, "one"), ("abc", None)], "text string, lang string")
    model = language.learn(table)
    mixed = f"{words(draw, 300, 'abcde')} {words(draw, 100, 'vwxyz')}"
    rows = sorted(language.predict(documents(spark, [words(draw, 9, "abcde"), words(draw, 9, "vwxyz"), mixed, None, "", "12 !", "½ ²"]), model).collect())
    assert [r.lang_pred for r in rows] == ["one", "two", "one", "und", "und", "und", "und"]
    assert rows[0].score == 1 and rows[2].score == pytest.approx(0.75, abs=0.04) and rows[3].score == 0
    empty = language.learn(table.limit(0))
    assert language.predict(documents(spark, ["abc"]), empty).first().lang_pred == "und"


def test_longest_repeats_equal_brute_force():
    draw = random.Random(5)
    for _ in range(200):
        text = [draw.randint(0, 2) for _ in range(draw.randint(0, 25))] + [9]
        longest = [max([0] + [next(k for k in range(99) if max(i, j) + k >= len(text) or text[i + k] != text[j + k]) for j in range(len(text)) if j != i]) for i in range(len(text))]
        assert quality.longest_repeats(np.array(text)).tolist() == longest


def test_quality_counts_and_verdicts(spark):
    draw = random.Random(6)
    clean, passage = words(draw, 300, "abcdefghijklm"), words(draw, 60, "nopqrstuvw")
    texts = [clean, None, "", "a b c a b c", "x y\nx y\n\n\nx y \n#|", f"{clean} {passage} {passage} {passage} {passage}", clean + " the same line again" * 100]
    rows = sorted(quality.judge(documents(spark, texts)).collect())
    for row, text in zip(rows, texts, strict=True):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(found[k : k + 3]) for k in range(len(found) - 2))
        again = {k + j for k in range(len(found) - 2) if windows[tuple(found[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        failed = len(found) < 50 or 100 * len(again) > 50 * len(found)
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(again))
        assert (row.n_dup_lines, row.n_symbols, row.base_failed) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text or "")), failed)
    assert [r.kept for r in rows] == [True] + [False] * 6
    assert not rows[5].base_failed and rows[5].longest_repeat == 180


@pytest.mark.parametrize("many", [False, True])
def test_url_verdicts_equal_brute_force(spark, many):
    draw = random.Random(7)
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("a.com", "", "block")]
    name = lambda: ".".join(draw.choice(["a", "b", "example", "x-y"]) for _ in range(draw.randint(0, 2)))
    if many:
        rules += [(f"{name()}.{draw.choice(['org', 'com'])}".strip("."), "/" + "".join(draw.choice("ab/") for _ in range(draw.randint(0, 4))), draw.choice(["allow", "block"])) for _ in range(80)]
    urls = [None, "", "no scheme", "http://", "x://ORG/", "http://org", "https://Example.ORG/es/?q=http://com/de/", "http://example.org/en/12#a", "http://b.example.org/en/1", "a:b://com/fr/x"]
    urls += [f"http://{name()}.{draw.choice(['org', 'com', 'net'])}/{draw.choice(['', 'fr/', 'es/', 'de/'])}{''.join(draw.choice('ab/') for _ in range(draw.randint(0, 5)))}" for _ in range(300)] * 2
    best = {}
    for host, path, verdict in rules:
        best[host, path] = max(verdict, best.get((host, path), ""))

    def judge(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.lower()
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in best.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == {k: judge(u) for k, u in enumerate(urls)} and len(rows) == len(urls)
    assert {r.verdict for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, [])).collect()} == {"allow"}


def test_secrets_are_found_and_masked(spark):
    """All keys here are random strings made up for the test."""
    draw = random.Random(8)
    key = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(40))
    hidden = [key() for _ in range(30)]
    texts = [f'{words(draw, 20)}\ntoken = "{k}" {words(draw, 20)}' for k in hidden]
    texts += [f"{words(draw, 20)} commit {key()} {words(draw, 5)} averylongwordofletters" for _ in range(30)] + [None, "", hidden[0]]
    docs = documents(spark, texts)
    found = secrets.find_secrets(docs)
    assert {(r.doc_id, r.secret) for r in found.collect()} >= set(enumerate(hidden))
    assert not {r.doc_id for r in found.collect()} & set(range(30, 62))
    masked = secrets.mask_secrets(docs, found)
    rows = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == docs.columns and len(rows) == len(texts)
    assert all(rows[k] == texts[k].replace(h, secrets.MASK) for k, h in enumerate(hidden))
    assert all(rows[k] == texts[k] for k in range(30, 62))
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_secrets_keep_their_names(spark):
    """All keys and passwords here are made up for the test."""
    draw = random.Random(12)
    key = lambda n=40: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    hidden = [(f"{words(draw, 1)} {name}", value) for _ in range(12) for name, value in (
        ("API_KEY=", key()), ("export AWS_SECRET_ACCESS_KEY=", key()), ("password = ", f"{key(4)}!{key(3)}"), ('db_password: "', f"x7 {key(5)}&b"))]
    texts = [f"{words(draw, 9)}\n{before}{value}" + '"' * before.endswith('"') + f" {words(draw, 9)}" for before, value in hidden]
    texts += [f"{words(draw, 9)} {name}{key()} {words(draw, 5)}" for _ in range(20) for name in ("commit ", "sha256=", "checksum: ")]
    docs = documents(spark, texts)
    candidates = {(r.doc_id, r.secret): r.before for r in secrets.find_candidates(docs).collect()}
    assert all(re.search("API_KEY=|ACCESS_KEY=|password", candidates[k, value]) for k, (_, value) in enumerate(hidden))
    found = secrets.find_secrets(docs)
    assert {(r.doc_id, r.secret) for r in found.collect()} == {(k, value) for k, (_, value) in enumerate(hidden)}
    rows = {r.doc_id: r.text for r in secrets.mask_secrets(docs, found).collect()}
    assert all(rows[k] == texts[k].replace(value, secrets.MASK) for k, (_, value) in enumerate(hidden))
    short = spark.createDataFrame([(0, "", "ab1\\Ec", "", 1.0)], "doc_id long, path string, secret string, before string, probability double")
    assert secrets.mask_secrets(documents(spark, ["pwd=ab1\\Ec, xab1\\Ecd"]), short).first().text == "pwd=[secret], xab1\\Ecd"


def test_network_learns_and_keeps_state_over_windows():
    draw = np.random.default_rng(9)
    docs = [np.append(draw.integers(0, 5, 90) + 5 * (k % 2), 10) for k in range(2000)]
    network = Gru(11, 10)
    for _ in range(3):
        network.train(np.concatenate(docs), 0.01)
    together, alone = network.score(docs[:9]), [network.score([d])[0] for d in docs[:9]]
    assert np.allclose(together, alone, atol=1e-2)
    assert -together.sum() / sum(map(len, docs[:9])) < math.log(5) + 0.15
    assert len(network.score([])) == 0


def test_likelihoods(spark):
    draw = random.Random(10)
    texts = [None, "", *[words(draw, 80, draw.choice(["abc", "xyz"])) for _ in range(300)]]
    held_out = F.col("doc_id") % 10 == 0
    rows = sorted(lm_scores.score_documents(documents(spark, texts), held_out).collect())
    counts = Counter(w for k, t in enumerate(texts) if k % 10 for w in [*(t or "").split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for row, text in zip(rows, texts, strict=True):
        tokens = [*(text or "").split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert lm_scores.score_documents(documents(spark, texts).limit(0), held_out).count() == 0
    assert lm_scores.score_documents(documents(spark, texts[:5]), F.lit(True)).count() == 5


def test_rare_words_carry_a_number_and_no_text_for_their_document(spark):
    plan = plan_text(lm_scores.score_documents(documents(spark, ["a b c", "a b d", None]), F.lit(False)))
    assert "row:bigint" in plan


def test_long_assigned_values_are_whole_candidates(spark):
    """Values made up here, with thousands of escapes or points."""
    quoted, plain = "ab\\n1" * 5000, "Ab1.x" * 5000
    docs = documents(spark, [f'password = "{quoted}" and more', f"api_key={plain} and more"])
    assert {(r.doc_id, r.secret) for r in secrets.find_candidates(docs).collect()} == {(0, quoted), (1, plain)}
