from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cropcast.llm import chat, link_trust
from cropcast.llm.templates import TemplateError, compile_template, fold, parse


def render(source, **values):
    return "".join(text for text, _ in compile_template(source, {"up": str.upper})(**values))


def test_templates_write_values_loops_and_choices():
    assert render("{% for x in xs %}{{ x.a + '!' | up }}{% endfor %}", xs=[{"a": "b"}, {"a": "c"}]) == "b!c!"
    assert render("{% if not (a == 1 or b) %}x{% else %}{{ 'y' }}{% endif %}", a=1, b=0) == "y"


def test_known_parts_are_worked_out_before():
    assert len(fold(parse("a{{ 'b' + 'c' | up }}{% if 1 == 1 %}d{% endif %}"), {"up": str.upper})) <= 2


@pytest.mark.parametrize("source", ["{{ a.__class__ }}", "{{ open }}", "{{ a | none }}", "{% if a %}", "{% exec a %}", "{{ a b }}", "{{ a[0] }}"])
def test_templates_reach_nothing_else(source):
    with pytest.raises(TemplateError):
        render(source, a="text")


@given(st.lists(st.sampled_from(["\\", "<", "s>", "/s>", "|", ">", "[", "INST]", "/INST]", "<SYS>>", "\n", "é"]), max_size=12).map("".join))
def test_escaped_text_holds_no_control_string(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(control in escaped for control in chat.CONTROL)


def test_conversations_read_back_as_they_were(spark):
    # made-up turns, some with control strings in their texts
    turns = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<|assistant|>\nhi"), (2, 0, None, None),
             (2, None, "assistant", "first\\"), (2, 0, None, None), (None, 0, "user", "x" * 5000)]
    table = spark.createDataFrame([(*t, "other") for t in turns], "conv_id long, turn long, role string, text string, piece string")
    found = {r.conv_id: r for r in chat.digest_conversations(chat.format_conversations(table)).collect()}
    expected = {1: [turns[1], turns[0]], 2: [turns[3], turns[2], turns[2]], None: [turns[5]]}
    for conv_id, own in expected.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text for _, _, role, text in own if role == "assistant")
        r = found[conv_id]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())


def test_long_conversations_come_in_pieces():
    write = compile_template(chat.TEMPLATE, {"escape": chat.escape})
    turns = [{"role": "assistant", "text": f"turn {i}"} for i in range(50)]
    pieces = list(chat.pieces_of(write(turns=iter(turns)), most=100))
    assert len(pieces) > 5 and chat.read_back(iter(pieces))[0] == 50


PAGES = [(1, "http://a.org/x", ""), (2, "https://B.org?x", ""), (3, "http://spam.net/de/1", ""), (4, "http://spam.net/en/1", ""),
         (5, "http://friend.com/", '<a href="http://spam.net/q">'), (6, "http://linked.com/", ""), (7, None, None), (8, "no host", ""),
         (9, "http://a.org/y", '<a href="//LINKED.com/">'), (9, "http://a.org/y", '<a href="//LINKED.com/">')]


def test_pages_are_judged_by_rule_then_by_links(spark):
    pages = spark.createDataFrame([(*p, 1.0) for p in PAGES], "page_id long, url string, html string, rank double")
    found = {r.page_id: r for r in link_trust.judge_pages(pages, allow=["org/"], block=["net/de/"]).collect()}
    assert {i: (r.host, r.path, r.rule, r.verdict) for i, r in found.items()} == {
        1: ("a.org", "/x", "org/", "allow"), 2: ("b.org", "", None, "allow"), 3: ("spam.net", "/de/1", "net/de/", "block"),
        4: ("spam.net", "/en/1", None, "block"), 5: ("friend.com", "/", None, "block"), 6: ("linked.com", "/", None, "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("a.org", "/y", "org/", "allow")}
    assert found[6].trust > 0 and found[5].distrust > 0
    assert link_trust.judge_pages(pages.limit(0), allow=["org/"], block=[]).count() == 0


def test_hosts_are_joined_through_domains_without_pages(spark):
    hosts = ["m.x.example.com", "shop.example.com", "a.b.co.uk", "c.co.uk", "10.0.0.1", None]
    pages = spark.createDataFrame([(h, '<a href="//www.far.example.net/">') for h in hosts[:1]] + [(h, "") for h in hosts[1:]], "host string, html string")
    edges = {(r.a, r.b) for r in link_trust.host_links(pages).collect()}
    up = {("m.x.example.com", "x.example.com"), ("x.example.com", "example.com"), ("shop.example.com", "example.com"),
          ("a.b.co.uk", "b.co.uk"), ("www.far.example.net", "far.example.net"), ("far.example.net", "example.net")}
    assert edges == up | {(b, a) for a, b in up} | {("m.x.example.com", "www.far.example.net")}


def test_trust_reaches_hosts_many_links_away_and_settles(spark):
    edges = [(f"h{i}", f"h{i + 1}", 1.0) for i in range(18)] + [("p", "q", 1.0), ("q", "p", 1.0)]
    seeds = spark.createDataFrame([("trust", "h0", 1.0), ("trust", "p", 1.0)], "kind string, host string, weight double")
    found = {r.host: r.rank for r in link_trust.propagate(spark.createDataFrame(edges, "a string, b string, weight double"), seeds).collect()}
    assert found["h18"] == pytest.approx(0.5 * 0.15 * 0.85**18, rel=1e-3)
    assert found["p"] == pytest.approx(0.5 * 0.15 / (1 - 0.85**2), abs=1e-4)
