"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from paddock.llm import decontaminate, licenses, lines, mixing, repeats, search, shards, similar, toxicity, urls
from paddock.llm.graph import components

DOCUMENT = "doc_id long, text string, source string, row long, part string"


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def documents(spark, texts):
    """Rows with clashing extra columns, a null id, null and empty texts and a repeated row."""
    rows = [(i, t, f"s{i % 3}", i, "x") for i, t in enumerate(texts)]
    rows += [(None, "a row without an id", None, None, None), (9001, None, "s0", 1, "y"), (9002, "", "s0", 1, "y")]
    return spark.createDataFrame(rows + rows[:1], DOCUMENT)


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(3)
    base = words(rng, 120)
    texts = [" ".join(base)]
    for k in range(12):
        near = list(base)
        for _ in range(k // 3):
            near[rng.randrange(120)] = "changed"
        texts.append(" ".join(near))
    return texts + [" ".join(words(rng, rng.choice([1, 2, 3, 40, 3000]))) for _ in range(20)]


def test_similar_documents_equal_brute_force(spark, copies):
    df = documents(spark, copies)
    rows = df.select("doc_id", "text").collect()

    def grams(text):
        w = (text or "").lower().split()
        return frozenset(tuple(w[i : i + 3]) for i in range(len(w) - 2)) if len(w) > 2 else frozenset([tuple(w)] if w else [])

    sets = [grams(r["text"]) for r in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    least = {k: min((r["doc_id"] for r, x in zip(rows, label) if x == k and r["doc_id"] is not None), default=None) for k in label}
    expected = sorted((str(r["doc_id"]), len(s), str(least[k])) for r, s, k in zip(rows, sets, label))
    groups = similar.similar_documents(df, shingle=3, percent=90)
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in groups.collect()) == expected
    kept = similar.one_of_each(df, groups)
    assert kept.columns == df.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted({i for i, _, root in expected if i == root})


def test_tiles_find_reordered_parts():
    item = list("abcdefghijklmnopqrst")
    document = ["x"] * 4 + item[10:] + ["y"] + item[:10]
    places = [(i, j) for i in range(21) for j in range(16) if document[i : i + 5] == item[j : j + 5]]
    assert decontaminate.tiles(places, 5) == [(4, 10, 10), (15, 0, 10)]


def test_contaminated_documents(spark):
    rng = random.Random(5)
    item, other = words(rng, 40), words(rng, 40)
    texts = [" ".join(words(rng, 50) + item[20:] + item[:20]), " ".join(words(rng, 200)), " ".join(other[:15] + words(rng, 30))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, None), (None, "too short")], "item_id long, text string")
    df = documents(spark, texts)
    leaks = decontaminate.contaminated(df, benchmark)
    assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in leaks.collect()} == {(0, 7, 1.0)}
    assert decontaminate.clean_documents(df, leaks).where("doc_id = 0").count() == 0
    assert decontaminate.clean_documents(df, leaks).count() == df.count() - 2


def test_short_benchmark_items_match_as_phrases(spark):
    items = ["Paris", "forty two", "a b c", "one two three four", "un deux trois quatre cinq"]
    texts = ["In paris, forty-two! Forty two.", "a b", "x a b c", "one two three", "ONE two three four", "zero un deux trois quatre cinq", "c b a", None, ""]
    texts.append("forty two " * 2000)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.contaminated(documents(spark, texts), benchmark)

    def split(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def holds(text, item):
        return any(text[i : i + len(item)] == item for i in range(len(text)))

    expected = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if holds(split(t), split(item))}
    # The first text's row stands in the table twice.
    assert {(r["doc_id"], r["item_id"], r["coverage"]) for r in found.collect()} == {(*pair, 1.0) for pair in expected}


def test_repeated_passages_are_cut_at_their_offsets(spark):
    passage = " ".join(f"p{i}" for i in range(30)) + "."
    texts = [f"Début here. {passage} End of it.", f"Another start é. {passage} Different end.", "Nothing shared at all."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeats.repeated_passages(df)
    (row,) = found.collect()
    assert (row["doc_id"], row["kept_doc_id"], row["n_words"]) == (1, 0, 30)
    assert texts[1].encode()[row["start"] : row["end"]].decode() == passage[:-1]
    assert repeats.without_passages(df, found).where("doc_id = 1").first()["text"] == "Another start é. . Different end."


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(11)
    sentences = [" ".join(words(rng, n)) for n in (1, 2, 3, 5, 8, 12, 20)]
    texts = ["We use cookies.", "we use COOKIES", "four words stand here", "four words stand here", "word " * 30000, "\n\n", "..."]
    for _ in range(60):
        texts.append("\n".join(". ".join(rng.choice(sentences) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(1, 6))))
    df = documents(spark, texts)
    # A repeated row repeats its whole text, and its copies cannot be told apart by id.
    rows = sorted(df.select("doc_id", "text").collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0))

    def units(text, end):
        at = 0
        for part in [*re.finditer(end, text), None]:
            stop = part.start() if part else len(text)
            found = re.findall(r"\w+", text[at:stop].lower())
            if found:
                yield tuple(found)
            at = part.end() if part else stop

    seen, expected = {False: set(), True: set()}, []
    for r in rows:
        run, place, long, lines_found, word = 0, 0, [], [], 0
        for unit in units(r["text"] or "", r"\n|[.!?](?=\s|$)"):
            repeated = unit in seen[False]
            seen[False].add(unit)
            if not repeated:
                long.append((place, run))
                run, place = 0, word + len(unit)
            else:
                run += len(unit)
            word += len(unit)
        long = [(a, n) for a, n in [*long, (place, run)] if n >= repeats.PASSAGE_WORDS]
        word = 0
        for line in units(r["text"] or "", r"\n"):
            if len(line) < repeats.PASSAGE_WORDS and line in seen[True] and not any(a <= word < a + n for a, n in long):
                lines_found.append(len(line))
            seen[True].add(line)
            word += len(line)
        expected += [(r["doc_id"], n) for n in [*(n for _, n in long), *lines_found]]
    found = [(r["doc_id"], r["n_words"]) for r in repeats.repeated_passages(df).collect()]
    assert sorted(found) == sorted(expected)
    assert {(1, 3), (3, 4), (0, 3)} <= set(found)
    assert repeats.repeated_passages(df.limit(0)).count() == 0


def test_repeated_lines_keep_one_of_a_group(spark):
    rng = random.Random(2)
    line = words(rng, 60)
    near = [*line[:59], line[59] + "x"]
    df = documents(spark, ["\n".join([" ".join(line), "Short."]), "SHORT!\n" + " ".join(words(rng, 60)), " ".join(line).upper(), " ".join(near)])
    found = {(r["doc_id"], r["line"], r["kept_doc_id"]) for r in lines.repeated_lines(df).collect()}
    assert {(1, 0, 0), (2, 0, 0), (0, 0, 0), (0, 1, 0)} <= found
    assert not {(1, 1), (9001, 0), (9002, 0)} & {x[:2] for x in found}


def test_many_near_copies_of_a_line_form_one_group(spark):
    rng = random.Random(3)
    line = words(rng, 80)
    copies = [" ".join([*line[:i], f"changed{i}", *line[i + 1 :]]) for i in range(80)]
    df = spark.createDataFrame(list(enumerate([" ".join(line), *copies])), "doc_id long, text string")
    found = lines.repeated_lines(df).collect()
    assert len(found) == len(copies) and {r["kept_doc_id"] for r in found} == {0}
    pairs = lines._buckets(df.selectExpr("doc_id as digest", "length(text) as length", "0L as sketch", "array(0L) as keys"))
    texts = df.selectExpr("doc_id", "text")
    assert lines._links(pairs, texts).distinct().count() == len(copies)


def test_lines_with_replaced_words_are_found(spark):
    rng = random.Random(4)
    texts = []
    for size, replaced in ((10, 1), (20, 1), (40, 4), (80, 8)):
        for _ in range(50):
            line = [f"w{rng.randrange(10000, 99999)}" for _ in range(size)]
            near = list(line)
            for i in rng.sample(range(size), replaced):
                near[i] = f"w{rng.randrange(10000, 99999)}"
            texts += [" ".join(line), " ".join(near)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["kept_doc_id"]) for r in lines.repeated_lines(df).collect()}
    expected = {(i + 1, i) for i in range(0, len(texts), 2)}
    assert found <= expected and len(found) >= 0.99 * len(expected)


def test_line_sketches_agree_as_often_as_words_do(spark):
    line = words(random.Random(5), 40)
    df = spark.createDataFrame([(0, " ".join(line)), (1, " ".join(reversed(line))), (2, " ".join(words(random.Random(6), 40))), (3, "too short")], "digest long, plain string")
    rows = {r["digest"]: r for r in lines._sketches(df).collect()}
    assert set(rows) == {0, 1, 2} and rows[0]["keys"] == rows[1]["keys"] and rows[0]["sketch"] == rows[1]["sketch"]
    assert not set(rows[0]["keys"]) & set(rows[2]["keys"])
    fours = [set(x) for x in lines._sets_of_four()]
    assert len(fours) == 40 and max(len(a & b) for i, a in enumerate(fours) for b in fours[:i]) == 1


def test_mix_stays_within_a_block_of_its_targets(spark):
    df = spark.range(4000).selectExpr("id as doc_id", "case when id % 10 < 5 then 'a' when id % 10 < 8 then 'b' else null end as source")
    rows = mixing.mixed(df, {"a": 0.2, "b": 0.3}, block_rows=5, parts=100).orderBy("position").collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) == 4000
    parts = {r["source"]: r["parts"] for r in mixing.source_parts(df.groupBy("source").count().withColumnRenamed("count", "rows"), {"a": 0.2, "b": 0.3}, 100).collect()}
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in rows)
    slots = sorted({(r["slot"], r["source"]) for r in rows}, key=lambda x: x[0])
    seen = dict.fromkeys(parts, 0)
    for t, (slot, source) in enumerate(slots[:200], 1):
        assert slot == t - 1
        seen[source] += 1
        assert all(abs(seen[s] - t * p / sum(parts.values())) < 1 for s, p in parts.items())


def test_permutation_is_reversible():
    for rows in (1, 2, 7, 100, 9973):
        numbers = np.arange(rows)
        moved = shards.permute(numbers, rows, 4)
        assert sorted(moved) == list(numbers)
        assert (shards.permute(moved, rows, 4, inverse=True) == numbers).all()


def test_shards_are_even_and_gapless(spark, copies):
    df = documents(spark, copies)
    out = shards.sharded(df, ["doc_id"], 7).collect()
    by_shard = [sorted(r["slot"] for r in out if r["shard"] == s) for s in range(7)]
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1 and len(out) == df.count()
    assert shards.sharded(df.limit(0), ["doc_id"], 7).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.integers(-3, 4, 6) / 4]) for i in range(60)]
    odd = [(100, None), (200, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (300, [float("nan")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = np.floor(np.array([v for _, v in vectors]) * 1024).astype(int)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in search.nearest(df, "vec_id % 20 = 0", k=5).collect()}
    expected = {}
    for q in (0, 20, 40):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(60) if i != q)[:5]
        expected |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == expected


def test_license_phrases_and_notices(spark):
    notice = licenses.NOTICES["mit-notice"].split()
    changed = " ".join([*notice[:8], "indeed", *notice[8:]])
    texts = ["MIT  License, mit-license; the general public\nlicense", f"Début. {changed}", "a license by mit", "license"]
    rows = {r["doc_id"]: r for r in licenses.license_report(documents(spark, texts).dropDuplicates()).collect()}
    assert tuple(rows[0])[1:7] == (8, 3, 0, 5, "gpl,mit", "gpl,mit")
    assert (rows[1]["n_base"], rows[1]["labels"]) == (0, "mit-notice") and 0.6 <= rows[1]["score"] <= 1
    assert [rows[i]["labels"] for i in (2, 3, 9001, 9002)] == [""] * 4
    assert [rows[i]["n_words"] for i in (2, 9001, 9002)] == [4, 0, 0]


def test_scattered_fragments_are_no_notice(spark):
    notice = licenses.NOTICES["mit-notice"].split()
    backwards = [w for i in range(len(notice) - 2, -1, -2) for w in notice[i : i + 2]]
    texts = ["to any person " * 10, " ".join(backwards), " filler words here ".join(" ".join(notice[i : i + 4]) for i in range(0, 16, 4)), "of this software and " * 5000]
    texts += [" ".join(["x"] * 7 + notice + ["y"] * 3 + notice[:14] + ["z"] + notice[14:]), " ".join(notice[:5])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in licenses.license_report(df).collect()}
    assert [rows[i]["labels"] for i in range(6)] == ["", "", "", "", "mit-notice", ""]
    spans = licenses.license_spans(df).where("doc_id = 4").first()["spans"]
    assert [s["first_word"] for s in spans] == [7, 10 + len(notice)] and spans[0]["share"] == 1
    assert licenses.license_report(df.limit(0)).count() == 0


def test_whole_license_texts(spark):
    df = spark.createDataFrame([(0, "Copyright X. " + licenses.TEXTS["mit-text"]), (1, licenses.TEXTS["isc-text"].upper())], "doc_id long, text string")
    rows = licenses.license_report(df).orderBy("doc_id").collect()
    assert [(r["labels"], r["score"]) for r in rows] == [("mit-notice,mit-text", 1.0), ("isc-text", 1.0)]


def test_license_places_equal_brute_force(spark):
    rng = random.Random(13)
    pool = ["mit", "License", "license", "APACHE", "general", "public", "É", "\u0130", "x9"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choice(pool) for _ in range(rng.choice([1, 5, 60, 5000]))) for _ in range(30)]
    df = documents(spark, texts)
    expected = []
    for r in df.select("doc_id", "text").collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")
        split = re.findall(licenses.WORD, text)
        at = {label: [i for i in range(len(split)) if split[i : i + len(p.split())] == p.split()] for label, p in licenses.PHRASES.items()}
        places = sorted(sum(at.values(), []))
        expected.append((str(r["doc_id"]), len(split), len(places), str(min(places, default=None)), str(max(places, default=None)), ",".join(x for x in sorted(at) if at[x])))
    found = licenses.license_report(df).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()
    assert sorted((str(r[0]), r[1], r[2], str(r[3]), str(r[4]), r[5]) for r in found) == sorted(expected)


def test_url_rules_and_templates(spark):
    given = ["HTTP://A.Example.NET/en/1?x", "http://b.net", "http://q.example.com/de/x#y", "https://w.org/fr/", "no url", None, "x://notnet/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(given)] + [(None, "http://b.net/a")], "page_id long, url string")
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judged_urls(pages).collect()}
    assert rows[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert rows[1][:3] == ("b.net", "", None)
    assert rows[2] == ("q.example.com", "/de/x", "example.com/de/", "block")
    assert rows[3] == ("w.org", "/fr/", "org/fr/", "allow")
    assert rows[4][:3] == rows[5][:3] == ("", "", None) and rows[6][:3] == ("notnet", "/", None)
    assert rows[None] == ("b.net", "/a", "net/", "block")


def test_unruled_urls_follow_similar_ones(spark):
    rules = (("block", "site.net/bad/"), ("allow", "site.net/good/"), ("block", "site.net/mixed/1"))
    paths = [f"/bad/{i}" for i in range(60)] + [f"/good/{i}" for i in range(60)] + ["/new/5"]
    pages = spark.createDataFrame([(i, f"http://site.net{p}") for i, p in enumerate(paths)], "page_id long, url string")
    found = {r["path"]: r for r in urls.judged_urls(pages, rules).collect()}
    assert found["/new/5"]["verdict"] == "allow" and found["/bad/1"]["template"] == "/bad/*"


def test_segments_without_judged_urls_do_not_follow_blocked_siblings(spark):
    rules = (("block", "shop.net/de/"), ("allow", "site.org/"))
    pages = [f"http://{host}/{part}/{i}" for host, n in (("a.shop.net", 40), ("b.shop.net", 3)) for part in ("de", "en", "fr") for i in range(n)]
    pages += [f"http://site.org/{i}" for i in range(60)]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    for r in urls.judged_urls(df, rules).collect():
        assert r["verdict"] == ("block" if "/de/" in r["path"] else "allow"), r


def test_branches_learn_from_the_same_branch_elsewhere(spark):
    rules = (("block", "a.com/x/shop/deals/"), ("block", "b.com/x/shop/deals/"), ("allow", "a.com/x/shop/help/"), ("allow", "c.com/"))
    given = [f"http://{host}/x/shop/{part}/{i}" for host in ("a.com", "b.com", "c.com", "d.com") for part in ("deals", "help") for i in range(30)]
    given += [f"http://c.com/{i}" for i in range(60)] + ["http://d.com/", "http://d.com/x/" + "y/" * 3000, None]
    df = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    rows = urls.judged_urls(df, rules).collect()
    assert len(rows) == len(given)
    # c.com allows its deals and so keeps apart from the others, whose mixed evidence says too little about d.com.
    shares = {(r["host"], r["path"].split("/")[3]): r["blocked_share"] for r in rows if r["path"].count("/") == 4}
    assert shares["c.com", "deals"] < 0.2 < 0.5 < shares["d.com", "deals"] < shares["a.com", "deals"]
    assert shares["d.com", "help"] < 0.2
    # Without that exception, d.com's deals are rejected like the others.
    rows = urls.judged_urls(df.where("url not like 'http://c.com/x/shop/deals%'"), rules).collect()
    assert {r["verdict"] for r in rows if "d.com/x/shop/deals" in r["host"] + r["path"]} == {"block"}
    assert {r["verdict"] for r in rows if r["host"] == "d.com" and "deals" not in r["path"]} == {"allow"}
    assert urls.judged_urls(df.limit(0), rules).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)
    # Made-up insults stand for toxic wording.
    insults = ["blorgface", "snarkwit", "grumbletoad"]

    def text(bad):
        w = ["".join(rng.choice("aeiourstln") for _ in range(rng.randrange(2, 8))) for _ in range(80)]
        for _ in range(4 if bad else 0):
            w.insert(rng.randrange(80), rng.choice(insults))
        return " ".join(w)

    model = toxicity.train([text(True) for _ in range(60)], [text(False) for _ in range(120)])
    held_out = [(text(i % 2 == 1), i % 2 == 1) for i in range(100)]
    assert sum((model.score(t) >= toxicity.REJECT) == bad for t, bad in held_out) >= 95
    scores = toxicity.scored(documents(spark, [text(True)]), model).collect()
    assert all(0 <= r["score"] <= 1 for r in scores) and max(r["score"] for r in scores if not r["text"]) < 0.5
    assert toxicity.train([], []).score("anything") < 0.01


def test_toxic_phrases_of_short_words_score_high():
    rng = random.Random(9)

    def plain(n):
        return ["".join(rng.choice("aeiourstln") for _ in range(rng.randrange(2, 8))) for _ in range(n)]

    def text(phrase):
        w = plain(60)
        for _ in range(3 if phrase else 0):
            w.insert(rng.randrange(60), phrase)
        return " ".join(w)

    # A made-up insult of short words stands for toxic wording.
    model = toxicity.train([text("yob oaf") for _ in range(60)], [text("") for _ in range(120)])
    assert model.score(text("yob oaf")) > toxicity.REJECT > 0.3 > model.score(text(""))
    assert model.score("YOB, oaf! You yob oaf.") > toxicity.REJECT
    # One window of a very long text is not enough to condemn it, but is seen.
    long = " ".join(plain(20_000))
    assert model.savings(f"{long} yob oaf yob oaf")[-1] > toxicity.SPREAD


def test_words_follow_their_definition(spark):
    import pyarrow as pa

    from paddock.llm import tokens

    texts = ["A b\tc", None, "", "  É́ xY-z 9", "x" * 70, "b"]
    found = tokens.hash_words(pa.array(texts), tokens.ALPHANUMERIC)
    counts = [len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())) for t in texts]
    assert list(np.diff(found.bounds)) == counts
    assert found.hashes[1] == found.hashes[-1] != found.hashes[0]


def test_unrelated_long_texts_are_no_candidates():
    sets = [np.random.default_rng(seed).integers(0, 1 << 63, 5000).astype(np.uint64) for seed in range(3)]
    copy = np.concatenate([sets[0][:4800], sets[1][:200]])
    sets.append(copy)
    bins = [similar._unpacked(similar._packed(x), len(x)) for x in sets]
    found = {i: others.tolist() for i, others in similar._may_link(np.array([len(x) for x in sets]), bins, 80)}
    assert found == {0: [3], 1: [], 2: []}


def test_large_groups_keep_all_links(spark, monkeypatch):
    """Sets linked in a chain: most are apart from their group's hub."""
    monkeypatch.setattr(similar, "BLOCK", 4)
    rows = [(i // 30, i.to_bytes(2, "big"), i, 30, (i // 30 * 30).to_bytes(2, "big")) for i in range(60)]
    df = spark.createDataFrame(rows, "key long, set binary, place int, members int, hub binary").repartition(3)

    def neighbours(held):
        place = np.array(held["place"])
        for i in range(len(place) - 1):
            yield i, i + 1 + np.flatnonzero(abs(place[i + 1 :] - place[i]) == 1)

    found = components(similar._links(df, "key", neighbours)).collect()
    assert {(int.from_bytes(r["node"]), int.from_bytes(r["root"])) for r in found} == {(i, i // 30 * 30) for i in range(60)}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key_and_others_hardly_any(percent):
    rng = np.random.default_rng(7)
    # Half of every set is taken from 2,000 n-grams that all documents use.
    common = rng.integers(0, 1 << 63, 2000).astype(np.uint64)

    def made(size):
        return np.concatenate([rng.choice(common, size // 2, replace=False), rng.integers(0, 1 << 63, size - size // 2).astype(np.uint64)])

    def keys(grams):
        return set(similar._index_keys(np.sort(grams), percent).tolist())

    for size in [*range(5, 70), 127, 128, 250, 256, 1000, 1023, 1025]:
        base = made(size)
        # As many n-grams replaced, added or left out as the threshold allows.
        swapped = size * (100 - percent) // (100 + percent)
        grown = 100 * size // percent - size
        near = [np.concatenate([base[swapped:], made(swapped)]), np.concatenate([base, made(grown)])]
        assert all(keys(base) & keys(other) or set(base) == set(other) for other in near), size
    unrelated = [keys(made(300)) for _ in range(200)]
    assert len(set().union(*unrelated)) > 0.99 * sum(map(len, unrelated))
