"""Address rules and the spread of trust and distrust. All hosts are made up."""

import pytest

from snapvault.llm import urls

RULES = [*urls.RULES, ("block", "bad.org", "/"), ("allow", "good.org", "/")]


@pytest.fixture(scope="module")
def judge(spark):
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")

    def run(pages):
        rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
        out = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
        return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out}

    return run


def test_hosts_paths_and_rules(judge):
    cases = {
        "http://A.Example.COM/en/1?x=/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/fr/#a": ("x.net", "/fr/", "net/fr/", "block"),
        "http://x.net/fr": ("x.net", "/fr", None, "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://É.com?a://b/": ("É.com", "", None, "allow"),
        "x.com/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    assert judge([(url, None) for url in cases]) == dict(enumerate(cases.values()))


def test_links_carry_trust_and_distrust(judge):
    link = lambda *hosts: " ".join(f'<a class=x HREF="http://{h}/p">t</a>' for h in hosts)
    out = judge([
        ("http://good.org/", link("friend.io")), ("http://friend.io/", link("second.io", "friend.io")), ("http://second.io/", ""),
        ("http://bad.org/", link("victim.io")), ("http://partner.io/", link("bad.org")), ("http://victim.io/", None),
        ("http://ring.io/", "<a href=//partner.io>x</a>"), ("http://mixed.io/", link("good.org", "other.io")),
    ])
    assert [out[i][3] for i in range(8)] == ["allow", "allow", "allow", "block", "block", "allow", "block", "allow"]
    assert judge([]) == {}


def test_partly_blocked_hosts_count_by_their_pages(judge):
    link = lambda host: f'<a href="http://{host}/">t</a>'
    out = judge([
        *[("http://shop.net/es/", "")] * 3, ("http://shop.net/de/", link("sold.io")), ("http://fan.io/", link("shop.net")),
        *[("http://www.example.com/en/", link("cited.io"))] * 3, ("http://www.example.com/", ""), ("http://m.example.com/en/", ""),
        ("http://cited.io/", link("m.example.com") + link("www.example.com") * 3), ("http://sold.io/", ""),
    ])
    assert [out[i][3] for i in (3, 4, 10, 11)] == ["allow", "block", "allow", "allow"]
