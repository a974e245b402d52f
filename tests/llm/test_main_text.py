"""Pages made up for the test, with their articles written out."""

import random
import time

import pytest

from carepulse.llm.main_text import article, extract

P = "A long enough sentence of the article."
CASES = [
    (None, ""),
    ("", ""),
    ("no markup &amp; no end", "no markup & no end"),
    (f"<head><title>T</title></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav><div class='ad'>Buy now</div>"
     f"<article><h1>Title</h1><p><b>{P}<br><p>Yes.</p></article><footer>&copy; us</footer></body>", f"Title\n{P}\nYes."),
    (f"<script>var t='</p>'</script><p>{P}</p><!-- <p>hidden</p> --><p>a<b>b</b>\n\t c&nbsp;d</p>", f"{P}\nab c d"),
    (f"<article><p>{P}</p><div class=\"ad box\"><div>Buy</div> now</div><p>{P} 2</p></article><div id=comments><p>{P} me too</p></div>", f"{P}\n{P} 2"),
    (f"<div class=menu><a>One</a></div><div><a>One</a> <a>Two</a></div><div><p>{P}</p><p>5 &lt; 6 &#233;</p></div><form>{P}<input></form>", f"{P}\n5 < 6 é"),
    ("<nav>only a menu", ""),
    (f"<article><header><h1>Title</h1></header><p class=adventure>{P}", f"Title\n{P}"),
    (f"<article><h2><a href=x>Linked title</a></h2><p>{P}</p><aside><p>{P} A</p><p>B</p><p>C</p><p>D</p></aside><h2><a href=x>Linked heading</a></h2><p>{P} 2</p></article>",
     f"Linked title\n{P}\nLinked heading\n{P} 2"),
    (f"<div><p>{P}</p><div class=related><ul><li><a>A</a><li><a>B</a><li><a>C</a><li><a>D</a></ul></div><p>{P} 2</p></div><div class=comments><p>{P}</p></div>", f"{P}\n{P} 2"),
    (f"<main><p>{P}</p><nav><p>{P} A</p><p>B</p><p>C</p></nav><p>{P} 2</p></main>", f"{P}\n{P} 2"),
    (f"<div><div><p>{P}</p></div><aside><p>A</p><p>B</p><p>C</p><p>D</p></aside><section><p>{P} 2</p></section></div>", f"{P}\n{P} 2"),
    (f"<p class='social-policy'>{P}</p><h2 class=notice-board>{P} 2</h2><div class='share prices'>{P} 3</div><div class='share-buttons'>{P} 4</div>", f"{P}\n{P} 2\n{P} 3"),
    (f"<div class='content with-sidebar'>Site title<article><p>{P}</p></article>Imprint</div>", P),
    ("<p title='a > b'>" + "word " * 30000 + "</p>", ("word " * 30000).strip()),
]


@pytest.mark.parametrize("html, text", CASES)
def test_article(html, text):
    assert article(html) == text


def test_articles_in_random_nestings():
    rng = random.Random(2)
    furniture = ["<aside>{}</aside>", "<nav>{}</nav>", "<div class='ad box'>{}</div>", "<ul id=related-posts>{}</ul>", "<form>{}</form>"]
    for _ in range(300):
        text = []

        def nest(depth):
            out = []
            for _ in range(rng.randrange(1, 5)):
                kind = rng.random()
                if kind < 0.3 and depth:
                    name = rng.choice(["div", "section", "div class=text"])
                    out.append(f"<{name}>{nest(depth - 1)}</{name.split()[0]}>")
                elif kind < 0.5:
                    out.append(rng.choice(furniture).format("".join(f"<p>{P} {i}</p>" for i in range(rng.randrange(6)))))
                else:
                    text.append(f"Line {len(text)} of the text.")
                    out.append(f"<p>{text[-1]}</p>")
            return "".join(out)

        around = rng.choice(["<main>{}</main>", "<article>{}</article>", "<div>{}</div>", "{}"])
        page = "<body><nav><a>Home</a></nav>" + around.format(nest(3)) + "<footer>us</footer></body>"
        assert article(page) == "\n".join(text)


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<a '", '<p "x', "</div>", "<article><p>x", "<!-", "&lt"])
def test_malformed_pages_take_time_in_proportion(piece):
    start = time.process_time()
    article(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 10


def test_pages(spark):
    rows = [(i, f"u{i}", html) for i, (html, _) in enumerate(CASES)] + [(None, None, CASES[3][0]), (1, "u1", "")]
    web = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text")
    want = [(i, f"u{i}", text) for i, (_, text) in enumerate(CASES)] + [(None, None, CASES[3][1]), (1, "u1", "")]
    assert sorted(map(tuple, extract(web).collect()), key=repr) == sorted(want, key=repr)
    assert extract(web.limit(0)).count() == 0
