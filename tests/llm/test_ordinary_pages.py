"""Main text of pages as people write them; all are made up for the test."""

from __future__ import annotations

import pytest

from tillhouse.llm import main_text

A = "The council met on Tuesday to discuss the new bridge, which has been planned for nearly ten years."
B = "Most members agreed that the old one can no longer carry the traffic of a growing town."
C = "Work will begin in spring, and the road stays open for buses and bicycles until then."
TITLE = "A new bridge for the town"
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/about'>About us</a></li></ul>"
P = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
FOOT = "<footer><p>&copy; 2024 The Town Paper. All rights reserved.</p></footer>"

PAGES = {
    "body only": (f"<html><body><h1>{TITLE}</h1><p>{A}</p><p>{B}</p></body></html>", [TITLE, A, B]),
    "body with short second paragraph": (f"<body><h1>{TITLE}</h1><p>{A} {B}</p><p>{C}</p></body>", [TITLE, f"{A} {B}", C]),
    "plain divs": (f"<body><div>{MENU}</div><div><h1>{TITLE}</h1>{P}</div><div>&copy; 2024 The Town Paper</div></body>", [TITLE, A, B, C]),
    "social studies": (f"<body><nav>{MENU}</nav><div class='post social-studies'><h1>{TITLE}</h1>{P}</div>{FOOT}</body>", [TITLE, A, B, C]),
    "notice of award": (f"<body><article class='notice-of-award'><h1>{TITLE}</h1>{P}</article></body>", [TITLE, A, B, C]),
    "article": (f"<body><nav>{MENU}</nav><article><h1>{TITLE}</h1>{P}</article>{FOOT}</body>", [TITLE, A, B, C]),
    "main": (f"<body><header><p>The Town Paper</p></header><main><h1>{TITLE}</h1>{P}</main>{FOOT}</body>", [TITLE, A, B, C]),
    "main with sidebar": (f"<body><main><h1>{TITLE}</h1>{P}</main><aside><h3>Most read</h3><ul><li><a href='/1'>Rain again</a></li></ul></aside></body>", [TITLE, A, B, C]),
    "comments inside": (f"<body><article><h1>{TITLE}</h1>{P}<section id='comments'><div class='comment'><p>At last! I have waited for years.</p></div></section></article></body>", [TITLE, A, B, C]),
    "content id": (f"<body><div id='header'>The Town Paper</div><div id='content'><h2>{TITLE}</h2>{P}</div><div id='footer'>Imprint</div></body>", [TITLE, A, B, C]),
    "no heading": (f"<body><div id='menu'>{MENU}</div><div id='text'>{P}</div></body>", [A, B, C]),
    "quote": (f"<body><article><h1>{TITLE}</h1><p>{A}</p><blockquote>{B}</blockquote><p>{C}</p></article></body>", [TITLE, A, B, C]),
    "list": (f"<body><article><h1>{TITLE}</h1><p>{A}</p><ul><li>It is safer.</li><li>It is wider.</li></ul><p>{C}</p></article>{FOOT}</body>",
             [TITLE, A, "It is safer.", "It is wider.", C]),
    "subheadings": (f"<body><article><h1>{TITLE}</h1><p>{A}</p><h2>Why now</h2><p>{B}</p><h2>What next</h2><p>{C}</p></article></body>",
                    [TITLE, A, "Why now", B, "What next", C]),
    "links in text": (f"<body><nav>{MENU}</nav><article><h1>{TITLE}</h1><p>{A}</p><p>See <a href='/plan'>the whole plan</a> for more on this.</p><p>{C}</p></article></body>",
                      [TITLE, A, "See the whole plan for more on this.", C]),
    "nested divs": (f"<body><div><div><div>{MENU}</div></div><div><div><h1>{TITLE}</h1>{P}</div></div></div></body>", [TITLE, A, B, C]),
    "advert between": (f"<body><article><h1>{TITLE}</h1><p>{A}</p><div class='advert'>Buy new tyres today</div><p>{B}</p></article></body>", [TITLE, A, B]),
    "cookie bar": (f"<body><div class='cookie-consent'><p>We use cookies to improve this site.</p></div><div class='entry-content'><h1>{TITLE}</h1>{P}</div></body>", [TITLE, A, B, C]),
    "search form": (f"<body><form><label>Search</label><input><p>Find articles</p></form><section><h1>{TITLE}</h1>{P}</section></body>", [TITLE, A, B, C]),
    "menu planning": (f"<body><article class='menu-planning'><h1>{TITLE}</h1>{P}</article></body>", [TITLE, A, B, C]),
    "table layout": (f"<body><table><tr><td>{MENU}</td><td><h1>{TITLE}</h1>{P}</td></tr></table></body>", [TITLE, A, B, C]),
    "header in article": (f"<body><article><header><h1>{TITLE}</h1></header>{P}<footer class='tags'><a href='/t'>bridges</a></footer></article></body>", [TITLE, A, B, C]),
    "share buttons": (f"<body><article><h1>{TITLE}</h1><div class='share'><ul><li><a href='#'>Post</a></li><li><a href='#'>Mail</a></li></ul></div>{P}</article></body>", [TITLE, A, B, C]),
    "newsletter": (f"<body><main>{P}</main><section class='newsletter'><p>Get our news every morning.</p></section>{FOOT}</body>", [A, B, C]),
    "old tags": (f"<HTML><BODY><H1 ALIGN=center><FONT size=5>{TITLE}</FONT></H1><P>{A}<P>{B}<P>{C}</BODY></HTML>", [TITLE, A, B, C]),
    "related inside main": (f"<body><main><h1>{TITLE}</h1>{P}<div class='related'><h3>Read next</h3><ul><li><a href='/2'>Ferry stops</a></li></ul></div></main></body>", [TITLE, A, B, C]),
    "menu alone": (f"<body><nav>{MENU}</nav>{FOOT}</body>", []),
}


@pytest.fixture(scope="module")
def texts(spark):
    table = spark.createDataFrame([(i, name, page) for i, (name, (page, _)) in enumerate(PAGES.items())], "page_id long, url string, html string")
    return {r.url: r.text for r in main_text.extract_main_text(table).collect()}


@pytest.mark.parametrize("name", PAGES)
def test_page(texts, name):
    assert texts[name] == "\n\n".join(PAGES[name][1])
