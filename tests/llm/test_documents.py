"""Training-data operators over small tables built here, against brute force, round trips and known answers."""

import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from aerotrail.llm import decontaminate, host_trust, mixing, packing, page_text, pii, quality, simhash, token_counts
from aerotrail.llm.common import table
from aerotrail.llm.encoding import encoder, read_vocabulary
from tests.support import tables_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, hash int, host int"
LONG = "word and more " * 20_000
# Made-up texts: null, empty, blank, very long, repeated rows and ids, null keys, odd characters.
ODD = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", "a"),
    (4, LONG, "en", "b"),
    (5, "the same text of some words", "en", "b"),
    (5, "the same text of some words", "en", "b"),
    (6, "the same text of some words", None, None),
    (None, "no id here at all", "en", "c"),
    (7, "é日本\x00​ x", "en", "c"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, 0, "clash", 1, 2) for r in ODD], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_highest_quotients_equal_one_seat_at_a_time():
    rng = random.Random(1)
    for _ in range(200):
        votes = [rng.choice([0, rng.random(), rng.randint(1, 50)]) for _ in range(rng.randint(1, 8))]
        seats = rng.randint(0, 60)
        held = [0] * len(votes)
        for _ in range(seats if sum(votes) else 0):
            i = max(range(len(votes)), key=lambda k: (votes[k] / (2 * held[k] + 1), -k))
            held[i] += 1
        assert mixing.highest_quotients(votes, seats).tolist() == held


def test_mix_meets_targets_and_repeats_no_document_over_three_times(spark):
    rows = [(i, "w " * (1 + i % 90), "en", f"s{min(i % 7, 4)}" if i % 11 else None, 0, "", 0, 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = mixing.source_mix(docs).toPandas()
    assert len(mix) == 3000 and (mix["taken"] <= 3 * mix["size"]).all()
    by = mix.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by["taken"] - by["target"]) <= 0.01 * by["target"] + 20).all()
    assert mixing.source_mix(docs.repartition(5)).toPandas().sort_values("doc_id")["taken"].tolist() == mix.sort_values("doc_id")["taken"].tolist()
    words = mixing.mixed_documents(docs).agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD)))).first()[0]
    assert words == mix["taken"].sum()


def test_targets_stop_at_three_times_the_size_and_reshare():
    assert mixing.target_sizes([10, 1000, 1000], [5, 2, 1]).tolist() == pytest.approx([30, 1320, 660])


def test_page_text_leaves_only_the_article():
    page = """<html><head><title>T</title></head><body><header><a href=/>Site</a></header><nav>Menu</nav>
    <div class="cookie-notice">We use cookies.</div><main><h1>Head &amp; more</h1><p>Some <b>bold</b>
    text,<br>and more.<p>Second.<div id="comments"><p>Nice post!</div></main><script>if (a<b) "</p>"</script></body>"""
    assert page_text.main_text(page) == "Head & more\nSome bold text, and more.\nSecond."
    menu = "<div><a href=/>Home</a> <a href=/x>About</a></div>"
    story = "<div><p>A long text, which goes on, and says things. It ends.</p></div>"
    assert page_text.main_text(f"<body>{menu}{story}") == "A long text, which goes on, and says things. It ends."
    assert page_text.main_text("") == "" and page_text.main_text("<p") == "<p" and page_text.main_text("a < b") == "a < b"


def test_page_text_keeps_short_pieces_of_an_article():
    long = "<p>" + "Some words of a story, told at length. " * 10 + "</p>"
    items = "<ul>" + "".join(f"<li>Item number {i:05}</li>" for i in range(9)) + "</ul>"
    cells = "<table>" + "".join(f"<tr><td>Row {i}<td>{i * i}</tr>" for i in range(9)) + "</table>"
    end = "<section><h2>Sources</h2>" + "<p>A book</p>" * 5 + "</section>"
    for story in (long + items + long + cells + long, long + long + items, long + long + cells, long + items + end + long):
        pieces = len(re.findall("<(?:p|li|td|h2)>", story))
        for tag in ("article", "main", "div"):
            text = page_text.main_text(f"<body><ul><li><a href=/>Home</a></ul><{tag}>{story}</{tag}><div>Made by us</div>")
            assert text.removesuffix("\nMade by us").count("\n") + 1 == pieces and "Home" not in text
    assert page_text.main_text(f"<main><article>{long}{end}</article></main>").endswith("A book")


def test_page_text_matches_whole_names():
    long = "Some words of a story, told at length. " * 10
    story = f'<h2 id="related-work">Related work</h2><p>{long}</p><section id="search"><h3 id="menu">Search</h3><p>{long}</p></section>'
    want = "\n".join(["Related work", long.strip(), "Search", long.strip()])
    for name in ("has-sidebar", "content-with-sidebar", "sidebar", "sidebar-left wide"):
        for tag in ("article", "main"):
            assert page_text.main_text(f'<body><div class="{name}"><{tag}>{story}</{tag}></div>') == want
    teaser = "<article><p>Another story.</p></article>"
    for name in ("sidebar", "comments", "related-posts", "comment-list"):
        for tag in ("article", "div"):
            assert page_text.main_text(f'<{tag}><p>{long}</p></{tag}><div class="{name}">{teaser}</div>') == long.strip()


def test_page_text_of_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None, 0), (1, "u", "", 0), (None, "u", "<p>é x</p>", 0)], "page_id long, url string, html string, text int")
    assert [tuple(r)[2:] for r in page_text.extract_pages(pages).collect()] == [("", 0), ("", 0), ("é x", 3)]


def test_quality_is_learned_for_documents_it_never_saw(spark):
    tables = tables_dir("sf0.01")
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    scores = quality.quality_scores(docs, labels).join(labels, "doc_id").toPandas()
    held = scores[scores["held_out"]]
    assert (held["held_out"] == held["doc_id"].map(lambda i: zlib.crc32(str(i).encode()) % 4 == 2)).all()
    assert (held["predicted"] == held["quality"]).mean() >= 0.93


def test_quality_of_odd_and_empty_tables(spark, odd, empty):
    labels = spark.createDataFrame([(5, 1), (2, 0), (None, 1), (4, None)], "doc_id long, quality int")
    scores = quality.quality_scores(odd, labels).toPandas()
    assert len(scores) == len(ODD) and scores["score"].between(0, 1).all()
    assert quality.quality_scores(empty, labels.limit(0)).count() == 0
    assert quality.keep_good(odd, labels.limit(0), 0.0).columns == odd.columns


def test_edit_distances_and_embedding_find_edited_passages(spark, odd, empty):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    items = [[rng.choice(vocabulary) for _ in range(rng.randint(15, 60))] for _ in range(60)]
    docs = []
    for i, words in enumerate(items):
        edited = list(words)
        for _ in range(len(words) // 5):
            edited[rng.randrange(len(edited))] = "new"
        around = [rng.choice(vocabulary) for _ in range(80)]
        docs.append((i, " ".join(around[:40] + edited + around[40:]).title()))
        docs.append((1000 + i, " ".join(around)))
    benchmark = spark.createDataFrame([(i, ", ".join(w)) for i, w in enumerate(items)] + [(98, None), (99, "too short")], "item_id long, text string")
    found = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).toPandas()
    assert (found["doc_id"] == found["item_id"]).all() and len(found) >= 59
    assert (found["edits"] <= found["item_words"] // 5).all() and found["first_word"].between(35, 45).all()
    assert decontaminate.find_passages(odd, benchmark).count() == 0
    assert decontaminate.find_passages(empty, benchmark.limit(0)).count() == 0
    same = spark.createDataFrame([(1, "the same text of some words")], "item_id long, text string")
    kept = decontaminate.without_passages(odd, same)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 7, None}


def test_plain_personal_data_equals_its_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    rng = random.Random(1)
    for _ in range(5000):
        t = "".join(rng.choice("aB1.@_-+ (),0123456789é") for _ in range(rng.randint(0, 40)))
        want = [("email", *m.span()) for m in email.finditer(t)]
        want += [("ip", *m.span()) for m in ip.finditer(t) if all(int(p) < 256 for p in m[0].split("."))]
        want += [("phone", *m.span()) for m in phone.finditer(t) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        assert [s for s in pii.plain_spans(t) if s[0] != "card"] == want


@pytest.mark.parametrize(  # identifiers made up for the test
    ("text", "kind", "source"),
    [
        ("write to john.doe (at) example [dot] com today", "email", "john.doe (at) example [dot] com"),
        ("mail john at example dot com now", "email", "john at example dot com"),
        ("x јоhn@exаmple.com", "email", "јоhn@exаmple.com"),
        ("call plus one five five five one two three four five six", "phone", "plus one five five five one two three four five six"),
        ("card ４111 1111 1111 1111.", "card", "４111 1111 1111 1111"),
    ],
)
def test_disguised_personal_data_maps_back_to_its_source(text, kind, source):
    base, found = pii.find_personal_data(text)
    assert base == [] and [(k, text[a:b]) for k, a, b in found] == [(kind, source)]


def test_clean_text_and_odd_rows_hold_no_personal_data(odd, empty):
    assert pii.find_personal_data("meet me at example.com, one or two of us")[1] == []
    rows = pii.personal_data_digest(odd).collect()
    assert len(rows) == len(ODD) and {r.spans for r in rows} == {""}
    assert pii.personal_data_digest(empty).count() == 0


def test_simhash_equals_brute_force(spark):
    rng = random.Random(3)
    for _ in range(200):
        t = "".join(rng.choice("abAB é\x0b\n\x85ÄC  ") for _ in range(rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        assert simhash.fingerprint(t) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    values = {0} | {rng.getrandbits(64) for _ in range(50)}
    for _ in range(600):
        v = rng.choice(sorted(values))
        for b in rng.sample(range(64), rng.randint(1, 4)):
            v ^= 1 << b
        values.add(v)
    fingerprints = np.array(sorted(values), np.uint64)
    near = np.bitwise_count(fingerprints[:, None] ^ fingerprints[None]) <= 3
    want, got = np.arange(len(near)), np.arange(len(near))
    simhash.merge_linked(want, *np.nonzero(near))
    signed = fingerprints.view(np.int64).tolist()
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    place = {v: i for i, v in enumerate(signed)}
    simhash.merge_linked(got, np.array([place[r.src] for r in links]), np.array([place[r.dst] for r in links]))
    assert (got == want).all()


def test_simhash_groups_of_odd_rows(odd, empty):
    groups = {r.doc_id: r.component_id for r in simhash.simhash_digest(odd).collect()}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[5] == groups[6] == 5
    kept = simhash.one_of_each_group(odd)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} >= {1, 4, 5, 7, None}
    assert simhash.simhash_digest(empty).count() == 0


def test_urls_are_judged_by_rule_then_by_links(spark):
    pages = [
        (1, "http://Good.org/a?b", "<a href='http://ok.net/x'>"),
        (2, "http://bad.com/de/1", "x"),
        (3, "http://farm.net/", '<a class=x href="//bad.com/">'),
        (4, "http://ok.net/", None),
        (5, "http://example.org/en/12", None),
        (6, "no address", None),
        (7, None, None),
        (7, "http://org", ""),
    ]
    got = host_trust.judge_urls(spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, host int"))
    assert sorted(tuple("" if x is None else x for x in r)[:5] for r in got.collect()) == [
        (1, "good.org", "/a", "org/", "allow"),
        (2, "bad.com", "/de/1", "com/de/", "block"),
        (3, "farm.net", "/", "", "block"),
        (4, "ok.net", "/", "", "allow"),
        (5, "example.org", "/en/12", "example.org/en/1", "block"),
        (6, "", "", "", "allow"),
        (7, "", "", "", "allow"),
        (7, "org", "", "", "allow"),
    ]


def test_distrust_is_not_diluted_by_links(spark):
    def to(*hosts):
        return "".join(f"<a href='http://{h}/'>" for h in hosts)

    pages = [("http://bad.com/de/", ""), ("http://good.org/", to("partly.com", "fair.net"))]
    pages += [(f"http://farm{i}.net/", to("bad.com")) for i in range(3)]
    pages += [("http://mostly.net/", to("bad.com", "bad.com", "fair.net")), ("http://fair.net/", to("bad.com", "a.net", "b.net"))]
    pages += [(f"http://partly.com/de/{i}", "") for i in range(4)] + [("http://partly.com/", "")]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.host: r for r in host_trust.judge_urls(table).where("rule is null or rule = ''").collect()}
    assert {h for h, r in got.items() if r.verdict == "block"} == {"farm0.net", "farm1.net", "farm2.net", "mostly.net", "partly.com"}
    assert got["partly.com"].distrust == 0.8 and got["fair.net"].verdict == "allow"


def test_packed_rows_give_every_document_back(odd, empty):
    packed = packing.pack_tokens(odd.where("doc_id != 5"), row_tokens=512).withColumn("positions", packing.position_ids()).collect()
    pieces = {}
    for row in packed:
        ids = np.frombuffer(row.ids, "<u4")
        ends = row.cumulative_lengths
        assert len(ids) == 512 and row.positions == [p for a, b in zip(ends, ends[1:]) for p in range(b - a)]
        for doc, at, a, b in zip(row.doc_ids, row.doc_offsets, ends, ends[1:]):
            pieces.setdefault(doc, {})[at] = ids[a:b]
    coder = encoder(read_vocabulary())
    for doc, text, *_ in ODD:
        if doc not in (5, None):
            tokens = np.concatenate([pieces[doc][at] for at in sorted(pieces[doc])])
            assert tokens[-1] == coder.end_of_text and coder.encoding.decode(tokens[:-1].tolist()) == (text or "")
    assert packing.pack_tokens(empty).count() == 0


def test_best_fit_decreasing_uses_as_few_rows_as_a_plain_search():
    rng = random.Random(6)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 60))]
        free = []
        for n in sorted(lengths, reverse=True):
            fits = [f for f in free if f >= n]
            if fits:
                free.remove(min(fits))
            free.append((min(fits) if fits else 30) - n)
        rows = packing.best_fit_decreasing(lengths, 30)
        assert len(rows) == len(free) and sorted(i for r in rows for i in r) == list(range(len(lengths)))


def test_section_tokens_add_up_and_boundaries_follow_the_rule(spark, odd, empty):
    assert token_counts.owners(np.array([2, 6, 9]), np.array([4, 9])).tolist() == [0, 0, 1]  # a tie goes to the earlier
    assert token_counts.owners(np.array([1, 9]), np.array([2, 4, 9])).tolist() == [0, 2]
    rows = token_counts.count_section_tokens(odd).collect()
    coder = encoder(read_vocabulary())
    for row, (_, text, *_) in zip(rows, ODD, strict=True):
        assert row.n_tokens == sum(row.section_tokens) == len(coder.encode(text or ""))
        assert len(row.section_tokens) == (text or "").count("\n") + 1
    fields = token_counts.count_section_tokens(odd, ["lang", "text"]).collect()
    assert all(len(r.section_tokens) == 2 and sum(r.section_tokens) == r.n_tokens for r in fields)
    assert token_counts.count_section_tokens(empty).count() == 0


PARAGRAPHS = ["First sentence, with words. Another one here.", "Second paragraph, with words. More.", "Third paragraph, also long. Yes."]


@pytest.mark.parametrize("tag", ["<p title=Bob's>", '<p class="a"">', "<p data-x='a>b' title=\"it's\">", "<p a = \"x\" b=c'd>"])
def test_quotes_in_tags_lose_no_text(tag):
    page = f"<body><article>{''.join(tag + p + '</p>' for p in PARAGRAPHS)}</article></body>"
    assert page_text.main_text(page) == "\n".join(PARAGRAPHS)


def test_a_form_around_the_page_is_the_page():
    article = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    fields = "<nav><a href=/>Home</a></nav><input><select><option>One</select><button>Go</button>"
    assert page_text.main_text(f"<body><form>{fields}<div>{article}</div></form></body>") == "\n".join(PARAGRAPHS)
    assert page_text.main_text(f"<body><div>{article}</div><form><p>Leave a reply.</p>{fields}</form></body>") == "\n".join(PARAGRAPHS)
    assert page_text.main_text("<body><form><p>Please log in, now.</p><label>Name</label></form></body>") == ""


@pytest.mark.parametrize("part", ["<a ", "<font>", '<a b="', "</b>", "<!--", "<font><p>x</p>", "<p><font>x"])
def test_broken_pages_take_time_in_proportion(part):
    def seconds(n):
        start = time.process_time()
        page_text.main_text("<p>Some text.</p>" + part * n + "x")
        return time.process_time() - start

    assert seconds(40_000) < 0.5 + 20 * seconds(5000)


def test_trust_and_distrust_equal_dense_page_ranks(spark):
    rng = np.random.default_rng(6)
    n, d = 25, host_trust.DAMPING
    counts = rng.integers(0, 4, (n, n)) * (rng.random((n, n)) < 0.15)
    np.fill_diagonal(counts, 0)
    counts[:4] = 0  # hosts without links
    follow = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    seed = {k: np.where(rng.random(n) < 0.3, rng.random(n).round(2), 0) for k in ("trust", "distrust")}
    restarts = np.where(counts.any(axis=1), 1 - d, 1)
    want = {
        "trust": np.minimum(np.linalg.solve(np.eye(n) - d * follow.T, seed["trust"]), 1),
        "distrust": np.maximum(np.linalg.solve(np.eye(n) - d * follow, restarts * seed["distrust"]), seed["distrust"]),
    }
    seeds = spark.createDataFrame([(k, f"h{i}", float(v[i])) for k, v in seed.items() for i in range(n) if v[i]], "kind string, host string, seed double")
    links = spark.createDataFrame([(f"h{i}", f"h{j}", int(counts[i, j])) for i, j in zip(*np.nonzero(counts), strict=True)], "src string, dst string, links long")
    got = {(r.kind, r.host): r.score for r in host_trust.spread(seeds, links).collect()}
    for kind, scores in want.items():
        assert max(abs(got.get((kind, f"h{i}"), 0) - scores[i]) for i in range(n)) < 1e-3


def test_pages_of_unclosed_links_are_read_in_time(spark):
    pages = spark.createDataFrame([(1, "http://a.net/", "<a " * 300_000), (2, "http://b.net/", "<a href='http://c.net/'>")], "page_id long, url string, html string")
    assert host_trust.judge_urls(pages).count() == 2
