import pytest

from starmart.llm.url_trust import Rule, judge_urls

RULES = [Rule("org", "/", "allow"), Rule("bad.org", "/x/", "block"), Rule("spam.net", "/", "block")]


def page(number, url, *links):
    return number, url, "".join(f'<a class=x href="{x}">x</a>' for x in links), "made up"


def test_rules_and_links(spark):
    pages = [
        page(1, "http://A.org/p?q", "https://friend.com/", "/own"), page(2, "http://www.bad.org/x/1"), page(3, "http://bad.org/x"),
        page(4, "HTTP://spam.net/"), page(5, "http://friend.com/a#b"), page(6, "http://ring.com/", "//SPAM.net/buy"),
        page(7, "http://farm.com", "http://ring.com"), page(8, "http://alone.com/é"), page(9, "nothing"), (10, None, None, None),
        page(11, "http://notspam.net/"), page(11, "http://notspam.net/"), (None, "http://a.org/", "", "")]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string, host string"), RULES).collect()
    assert len(got) == len(pages)
    by = {r.page_id: tuple(r)[1:] for r in got}
    assert by[1] == ("a.org", "/p", "org/", "allow") and by[2] == ("www.bad.org", "/x/1", "bad.org/x/", "block")
    assert by[3] == ("bad.org", "/x", "org/", "allow") and by[4] == ("spam.net", "/", "spam.net/", "block")
    assert by[5] == ("friend.com", "/a", None, "allow") and by[8] == ("alone.com", "/é", None, "allow")
    assert by[6] == ("ring.com", "/", None, "block") and by[7] == ("farm.com", "", None, "block")
    assert by[9] == by[10] == ("", "", None, "allow") and by[11][3] == "allow"


def test_distant_hosts_are_reached_beside_many_unlinked_pages(spark):
    chain = [page(i, f"http://h{i}.com/", f"http://h{i - 1}.com/" if i else "http://spam.net/") for i in range(12)]
    ring = [page(20, "http://one.com/", "http://two.com/"), page(21, "http://two.com/", "http://one.com/", "http://h3.com/")]
    pages = [page(30, "http://spam.net/"), *chain, *ring, *[page(100 + i, f"http://quiet.org/{i}") for i in range(300)]]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string, host string"), RULES)
    assert {r.page_id: r.verdict for r in got.where("page_id < 30").collect()} == dict.fromkeys([*range(12), 20, 21], "block")


@pytest.mark.parametrize("rules", [RULES, RULES[:1]])
def test_no_rows(spark, rules):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), rules).count() == 0
