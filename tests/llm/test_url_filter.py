import math
import random
from collections import defaultdict

import pytest

from farspan.llm.queries import URL_RULES
from farspan.llm.url_filter import UrlRule, classify_urls, label_by_content
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id bigint, url string, bad boolean, host int, path int, leaf int"


def pages(spark, rows):
    """Build a DataFrame from synthetic ``(url, bad)`` rows, adding IDs and columns with conflicting names."""
    return make_df(
        spark, [(i, *row, 0, 0, 0) for i, row in enumerate(rows)], PAGES_SCHEMA
    )


def reference_templates(paths, parent_purity, segment_names=()):
    """Return ``(template, purity)`` by ID for one host's ``(id, segments, bad)`` rows, using default settings."""

    def smoothed_rate(labels, prior):
        return (sum(labels) + 5 * prior) / (len(labels) + 5)

    def segment_at(segments, depth):
        return [*segments, "/"][depth] if depth <= len(segments) else None

    labelled = [(segments, bad) for _, segments, bad in paths if bad is not None]
    purity, segment_names = smoothed_rate(
        [bad for _, bad in labelled], parent_purity
    ), dict(segment_names)
    for depth in range(max(len(segments) for _, segments, _ in paths) + 1):
        labels_by_segment, branches = defaultdict(list), defaultdict(list)
        for segments, bad in labelled:
            labels_by_segment[segment_at(segments, depth)].append(bad)
        for segment, segment_labels in labels_by_segment.items():
            branches[segment if len(segment_labels) >= 5 else None] += segment_labels
        rate_bins = {
            s: int(256 * smoothed_rate(v, purity))
            for s, v in branches.items()
            if len(v) >= 5
        }
        splits = []
        for threshold in sorted(set(rate_bins.values()))[:-1]:
            sides = [
                [s for s in rate_bins if (rate_bins[s] > threshold) == is_high]
                for is_high in (False, True)
            ]
            low, high = ([bad for s in side for bad in branches[s]] for side in sides)
            pooled_rate = sum(low + high) / len(low + high)
            variance = pooled_rate * (1 - pooled_rate) * (1 / len(low) + 1 / len(high))
            z_squared = (
                variance
                and (sum(high) / len(high) - sum(low) / len(low)) ** 2 / variance
            )
            score = z_squared - 2 * sum(
                len(s) * math.log(len(rate_bins) / len(s)) for s in sides
            )
            splits += [(-round(score, 6), threshold, sides)] * (score > 9)
        if not splits:
            continue
        sides, templates = min(splits)[2], {}
        default_side = max(sides, key=lambda side: (None in side, len(side)))
        for side in sides:
            if side is not default_side or (len(side) == 1 and None not in side):
                name = (
                    min(side) if len(side) == 1 else f"{{{min(side)}+{len(side) - 1}}}"
                )
                child_paths = [
                    path for path in paths if segment_at(path[1], depth) in side
                ]
                templates |= reference_templates(
                    child_paths, purity, segment_names | {depth: name}
                )
        remaining_paths = [path for path in paths if path[0] not in templates]
        return templates | (
            reference_templates(remaining_paths, purity, segment_names)
            if remaining_paths
            else {}
        )
    return {
        i: (
            "".join(
                "/" + segment_names.get(depth, "*") for depth in range(len(segments))
            ),
            purity,
        )
        for i, segments, _ in paths
    }


def test_template_tree_matches_reference_implementation(spark):
    rng = random.Random(6)
    rows = []
    paths_by_host = defaultdict(list)
    for i in range(2400):
        host = "aaabbc"[i % 6]
        segments = rng.choices("ghijklmn", range(1, 9), k=rng.randrange(1, 5))
        segments[0] += rng.choice("pqrstuvwxyz") * (i % 13 == 0)
        is_high_risk = {
            "a": segments[0] < "k",
            "b": segments[1:2] == ["n"],
            "c": len(segments) == 1,
        }[host]
        bad = rng.random() < 0.05 + 0.6 * is_high_risk + 0.3 * (segments[2:3] == ["m"])
        rows.append(
            (f"http://{host}.test/{'/'.join(segments)}", bad if i % 5 else None)
        )
        paths_by_host[host].append((i, segments, rows[-1][1]))
    labels = [bad for _, bad in rows if bad is not None]
    global_prior, expected = (sum(labels) + 1) / (len(labels) + 2), {}
    for paths in paths_by_host.values():
        expected |= reference_templates(paths, global_prior)
    assert collect_sorted_rows(
        classify_urls(pages(spark, rows)), "page_id", "template", "purity", "verdict"
    ) == [
        (i, template, pytest.approx(purity), "block" if purity > 0.6 else "allow")
        for i, (template, purity) in sorted(expected.items())
    ]
    assert len({purity for _, purity in expected.values()}) > 6


def test_deep_paths_are_classified_and_similar_sections_share_a_template(spark):
    names = [a + b for a in "ghijklmnop" for b in "qrstuvwxyz"]
    deep_prefix = "/x" * 40
    rows = [
        (f"http://a.test{deep_prefix}/{n}/{e}", e == "ads")
        for n in names
        for e in ("ads", "home")
    ]
    rows += [(f"http://b.test/{n}/{i}", n < "h") for n in names[:20] for i in range(8)]
    counts_df = (
        classify_urls(pages(spark, rows)).groupBy("host", "template", "verdict").count()
    )
    assert collect_sorted_rows(counts_df) == [
        ("a.test", "/*" * 41 + "/ads", "block", 100),
        ("a.test", "/*" * 41 + "/home", "allow", 100),
        ("b.test", "/*/*", "allow", 80),
        ("b.test", "/{gq+9}/*", "block", 80),
    ]


def test_large_rules_table(spark):
    bulk_rules_df = spark.range(50_000).selectExpr(
        "'block'", "'A.test'", "concat('/', id, '/')"
    )
    extra_rules = [
        ("allow", "a.test", "/7/"),
        ("allow", "b.a.test", "/8"),
        ("block", "c.test", None),
    ]
    rules_df = make_df(
        spark, extra_rules, "verdict string, host string, path string"
    ).union(bulk_rules_df)
    urls = ["a.test/7/x", "b.a.test/8/", "b.a.test/49999/", "a.test/50000/", "c.test"]
    classified_df = classify_urls(
        pages(spark, [(f"http://{url}", None) for url in urls]), rules_df
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(classified_df, "page_id", "rule", "verdict")
    ] == [
        ("a.test/7/", "block"),
        ("b.a.test/8", "allow"),
        ("a.test/49999/", "block"),
        (None, "allow"),
        ("c.test", "block"),
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.COM/en/x?q=/": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://net/fr/\n#a://b": ("net", "/fr/\n", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "://" + "/a" * 5000: ("", "/a" * 5000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = pages(spark, [(url, None) for url in cases])
    classified_df = classify_urls(df.union(df), URL_RULES)
    expected = [
        (i, *case, 0.5) for i, case in enumerate(cases.values()) for _ in range(2)
    ]
    assert (
        collect_sorted_rows(
            classified_df, "page_id", "host", "path", "rule", "verdict", "purity"
        )
        == expected
    )


def test_templates_propagate_labels_to_unlabelled_pages(spark, either_join):
    sections = ["news", "sport", "arts"]
    labelled = [
        *((f"http://a.test/{s}/{i}.html", i == 0) for s in sections for i in range(30)),
        *((f"http://a.test/tag/{i}.html", True) for i in range(12)),
        *((f"http://b.test/{chr(97 + i)}/ads", True) for i in range(20)),
        *((f"http://b.test/{chr(97 + i)}/home", False) for i in range(20)),
        *((f"http://c.test/tag/{i}.html", False) for i in range(20)),
        ("http://d.test/x", True),
    ]
    expected = {
        "http://a.test/tag/999.html": ("/tag/*", "block"),
        "http://a.test/sport/999.html": ("/*/*", "allow"),
        "http://b.test/newcomer/ads": ("/*/ads", "block"),
        "http://b.test/newcomer/home": ("/*/home", "allow"),
        "http://c.test/tag/999.html": ("/*/*", "allow"),
        "http://d.test/y": ("/*", "allow"),
        "http://a.test/tag/keep.html": ("/tag/*", "allow"),
    }
    df = pages(spark, [(url, None) for url in expected] + labelled)
    classified_df = classify_urls(df, [UrlRule("allow", "a.test", "/tag/keep")])
    actual = collect_sorted_rows(classified_df, "page_id", "template", "verdict")
    assert len(actual) == len(expected) + len(labelled)
    assert [row[1:] for row in actual[: len(expected)]] == list(expected.values())


def test_numbers_and_ids_become_placeholders(spark):
    rows = [
        *((f"http://a.test/item-{i}", True) for i in range(20)),
        *((f"http://a.test/{i:x}{'abcdef12' * 4}.json", False) for i in range(20)),
    ]
    templates_df = (
        classify_urls(pages(spark, rows)).select("template", "verdict").distinct()
    )
    assert collect_sorted_rows(templates_df) == [
        ("/item-{n}", "block"),
        ("/{id}.json", "allow"),
    ]


def test_content_labels_ignore_markup(spark):
    text = generate_text(1)
    html_docs = [
        f"<script>{'a&&b||' * 99}'</p>'</script><!-- {'### ' * 99} --><p>{text}{'&amp;' * 99}</p>",
        f"<p>{text.replace(' ', '!! ')}</p>",
        "<p>short" + "<" * 50_000,
        None,
    ]
    rows = [(i, None, html, 0, 0, 0) for i, html in enumerate(html_docs)]
    df = make_df(
        spark,
        2 * rows,
        "page_id int, url string, html string, text int, bad int, row int",
    )
    expected = [(0, False), (1, True), (2, None), (3, None)]
    assert collect_sorted_rows(label_by_content(df), "page_id", "bad") == sorted(
        2 * expected
    )
    assert label_by_content(df.limit(0)).isEmpty()


def test_empty_input_and_invalid_verdict(spark):
    assert classify_urls(pages(spark, []), URL_RULES).isEmpty()
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages(spark, []), [UrlRule("deny", "com", "/")])
