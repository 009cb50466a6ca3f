from tarmac.llm.html_text import extract_main_text, main_text

# Made-up pages for these tests.
ARTICLE = "<article><h1>Title &amp; more</h1><p>First, part\n of it.<br>Goes on</p><p>Second<b> bold</b> &lt;x&gt;.</article>"


def test_article_without_what_surrounds_it():
    page = (
        "<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><header><p>Site</p></header>"
        "<nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='ad'>Buy, now, cheap, things</div><!-- note -->"
        f"{ARTICLE}<div class='cookie-notice'>We use cookies</div><aside>Side</aside><form><p>Mail</p></form>"
        "<section id='comments'><p>Great, article, really, great</p></section><footer>&copy; me</footer></body></html>"
    )
    assert main_text(page) == "Title & more\nFirst, part of it. Goes on\nSecond bold <x>."


def test_best_container_and_its_siblings():
    long = "Plain prose, with commas, that goes on for a while and says what there is to say. " * 3
    links = "<div><a href='a'>" + "</a><a href='b'>".join(["Some other story, read it"] * 9) + "</a></div>"
    page = f"<body><div>{links}<div class='x'><p>{long}</p><p>{long}</p></div><div><p>{long}</p></div></div></body>"
    assert main_text(page) == "\n".join([long.strip()] * 3)


def test_nothing_of_an_article_in_nested_containers_is_lost():
    long = "Plain prose, with commas, that goes on for a while and says what there is to say."
    menu = "<div><a href='a'>One story</a> <a href='b'>Another story</a></div>"
    for count in (2, 12):
        parts = "".join(f"<div><div><div><p>{i} {long}</p></div></div></div>" for i in range(count))
        short = "<div><h2>Short</h2><ul><li>a</li></ul></div><div><table><tr><td>1</td></tr></table></div>"
        page = f"<body><div>{menu}<div id='content'>{parts}{short}</div></div></body>"
        assert main_text(page).split("\n") == [*(f"{i} {long}" for i in range(count)), "Short", "a", "1"]


def test_names_around_an_article_do_not_drop_it():
    text = "Title & more\nFirst, part of it. Goes on\nSecond bold <x>."
    for name in ("content has-sidebar", "elementor-widget", "share-enabled", "has-header", "widget", "header"):
        assert main_text(f"<div class='{name}'>{ARTICLE}</div><div class='ad'>Buy, now</div>") == text
        assert main_text(f"<div id='{name}'><p>All there is, to read.</p></div><div class='ad'>Buy</div>") == "All there is, to read."
    comments = "<div id='comments'><article>" + "A long, loud comment. " * 50 + "</article></div>"
    assert main_text(f"<div><p>Short text.</p><div class='cookie-notice'>Cookies</div></div>{comments}") == "Short text."


def test_dropped_elements_within_a_sentence_do_not_split_it():
    for inline in ("<span class='ad'>Buy</span>", "<svg><text>x</text></svg>", "<button>Go</button>", "<noscript><p>On<p>Off</noscript>", "<script>'<p>'</script>"):
        assert main_text(f"<article><p>One {inline} two</p><p>{inline} Three</p></article><p>Out</p>") == "One two\nThree"
    assert main_text("<article><p>One<nav><p>Menu</nav>two</article>") == "One\ntwo"


def test_odd_pages(spark):
    assert main_text(None) == main_text("") == main_text("<nav>a</nav>") == ""
    assert main_text("just text") == "just text"
    assert main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"
    assert main_text("<article><p><b>One<br><p>Two</p></article>") == "One\nTwo"
    rows = [(1, "u", ARTICLE, "x"), (1, "u", ARTICLE, "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(r.n_chars for r in got.collect()) == [0, 56, 56]
    assert extract_main_text(pages.limit(0)).collect() == []
