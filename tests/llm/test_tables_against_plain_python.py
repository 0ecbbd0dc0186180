"""What the operators return for whole tables, against slow and plain Python."""

import base64
import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import bloom, contamination, near_duplicates, quality_rules, secrets, url_rules, warc

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(spark, folder, table, *columns):
    return [tuple(x) for x in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def ordered(found):
    return sorted((tuple(x) for x in found), key=lambda row: [(x is not None, x) for x in row])


def test_near_duplicates(spark, folder):
    sets = {}
    for i, text in rows(spark, folder, "documents", "doc_id", "text"):
        words = SPACED.findall((text or "").translate(UPPER))
        sets.setdefault(i, []).append({tuple(words[k:k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))})
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    holders = {}
    for i, own in sets.items():
        for shingles in own:
            common = Counter()
            for shingle in shingles:
                for other in holders.setdefault(shingle, []):
                    common[other] += 1
                holders[shingle].append((i, len(shingles)))
            for (other, size), n in common.items():
                if 100 * n >= 85 * (len(shingles) + size - n):
                    a, b = sorted((top(i), top(other)))
                    group[b] = a
    expected = [(i, len(shingles), top(i), top(i) == i) for i, own in sets.items() for shingles in own]
    assert ordered(near_duplicates.document_groups(spark, folder).collect()) == ordered(expected)


def test_web_archive(spark, folder):
    pages = [(i, (html or "").encode()) for i, html in rows(spark, folder, "pages", "page_id", "html")]
    last = {}
    for i, payload in pages:
        last[payload] = max(i, last.get(payload, i))
    expected = {(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if last[p] == i else "revisit", None if last[p] == i else last[p])
                for i, p in pages}
    found = warc.page_archive(spark, folder).collect()
    # A repeated row is a revisit of its own page.
    assert len(found) == len(pages) and {tuple(x) for x in found if x.page_id != x.refers_to} == expected


def plain_quality(text):
    words = SPACED.findall(text)
    lines = [line for line in text.split("\n") if SPACED.search(line)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    chars, symbols = sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    twice, stops = len(lines) - len(set(lines)), sum(w in quality_rules.STOP_WORDS for w in words)
    ratios = {"chars_per_word": chars, "symbols_per_word": symbols, "stop_word_share": stops}
    ratios = {name: n / max(len(words), 1) for name, n in ratios.items()} | {"repeated_line_share": twice / max(len(lines), 1)}
    good = all((low is None or ratios[name] >= low) and (high is None or ratios[name] <= high)
               for name, (low, high) in quality_rules.LIMITS.items())
    return len(words), chars, symbols, twice, len(repeated), failed, good and not failed


def test_quality_rules(spark, folder):
    expected = [(i, *plain_quality(text or "")) for i, text in rows(spark, folder, "documents", "doc_id", "text")]
    assert ordered(quality_rules.document_quality(spark, folder).collect()) == ordered(expected)


def test_benchmark_overlap(spark, folder):
    holders, items = {}, {}
    for item, text in rows(spark, folder, "benchmark", "item_id", "text"):
        words = ALNUM.findall((text or "").translate(UPPER))
        for k in range(max(len(words) - 12, min(len(words), 1))):
            holders.setdefault(tuple(words[k:k + 13]), set()).add(str(item))
    sizes = {len(w) for w in holders}
    for i, text in rows(spark, folder, "documents", "doc_id", "text"):
        words = ALNUM.findall((text or "").translate(UPPER))
        hit, named = set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if found := holders.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    named |= found
        items.setdefault(i, set()).add((i, len(words), len(hit), len(named), hashlib.sha256(",".join(sorted(named)).encode()).hexdigest(),
                                        bool(hit) and 20 * len(hit) >= len(words)))
    # Rows that share an id but not a text count as one document, which this plain version does not model.
    single = {i for i, found in items.items() if len(found) == 1}
    found = contamination.document_overlap(spark, folder).collect()
    assert len(found) == len(items)
    assert ordered(x for x in found if x.doc_id in single) == ordered(x for i in single for x in items[i])


def plain_secrets(text):
    forms = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
             ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, group, least) in enumerate(forms)
             for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    counts = Counter(kind for *_, kind in found)
    digest = ",".join(f"{kind}:{begin}:{end}" for begin, _, end, kind in sorted(found))
    return counts["assign"], counts["access"], counts["hex"], hashlib.sha256(digest.encode()).hexdigest()


def test_secrets(spark, folder):
    expected = [(i, *plain_secrets(text or "")) for i, text in rows(spark, folder, "documents", "doc_id", "text")]
    assert ordered(secrets.document_secrets(spark, folder).drop("spans").collect()) == ordered(expected)


def plain_verdict(url):
    _, there, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest if there else "").groups()
    host = host.translate(UPPER)
    fits = [(len(h + p), len(h), h + p, verdict) for h, p, verdict in url_rules.RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_url_rules(spark, folder):
    expected = [(i, *plain_verdict(url)) for i, url in rows(spark, folder, "pages", "page_id", "url")]
    assert ordered(url_rules.page_verdicts(spark, folder).collect()) == ordered(expected)


def test_url_rules_keep_columns_of_any_name(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x", 7, "k")], "page_id long, url string, longest int, rule_host string").withColumn("fits", F.lit(3))
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    found = url_rules.judge_urls(pages, rules).first()
    assert (found.longest, found.rule_host, found.fits, found.rule) == (7, "k", 3, "org/")


def test_filters_grow_with_their_keys(spark, data_dir, monkeypatch):
    """Filters of other sizes change no result, and one for many keys still tells them apart."""
    assert [bloom.word_bits_for(n, 24) for n in (0, 10**6, 10**7, 10**12)] == [18, 18, 21, 24]
    folder = f"{data_dir}/sf0.001"
    before = [ordered(query(spark, folder).collect()) for query in (contamination.document_overlap, url_rules.page_verdicts)]
    monkeypatch.setattr(bloom, "WORD_BITS", 4)
    assert before == [ordered(query(spark, folder).collect()) for query in (contamination.document_overlap, url_rules.page_verdicts)]
    keys = spark.range(300_000).select(F.xxhash64("id").alias("key"))
    size = bloom.word_bits_for(300_000, 24)
    held = bloom.as_array(bloom.filter_words(keys, "key", size), size)
    others = spark.range(300_000, 400_000).select(F.xxhash64("id").alias("key"))
    found = [bloom.may_hold(held, k.toArrow()["key"].to_numpy().view("uint64")).mean() for k in (keys, others)]
    assert found[0] == 1 and found[1] < 0.05
