"""Which blocks of a page count as its main text. All pages are made up for the tests."""

import pytest

from ledgerflow.llm.page_text import main_text

TEXT = "The first part of the article says what it is about, and the rest of it says why that is so."
RUSSIAN = "Сегодня в городе открылась новая библиотека, и многие жители пришли посмотреть на неё после работы."
HUNGARIAN = "Tegnap megnyílt az új könyvtár a városban, ahová sok lakos ment el munka után megnézni azt."

PAGES = {
    "a class that only mentions a sidebar": (f'<div class="content has-sidebar"><p>{TEXT}</p></div>', TEXT),
    "an article that has no comments": (f'<article class="post no-comments"><p>{TEXT}</p></article>', TEXT),
    "reader comments inside an article": (f'<article><p>{TEXT}</p><div class="comments"><p>{TEXT} True.</p></div></article>', TEXT),
    "all of a page inside a form": (f"<form action='/page'><p>{TEXT}</p></form>", TEXT),
    "a short block beside a long one": (f"<div><p>{RUSSIAN}</p><p>Да.</p></div>", f"{RUSSIAN}\nДа."),
    "a language without stop words here": (f"<div><p>{HUNGARIAN}</p></div>", HUNGARIAN),
    "a list of ingredients": ("<h1>Soup</h1><ul><li>two onions<li>one carrot</ul>", "Soup\ntwo onions\none carrot"),
    "a long list without stop words beside prose": (f"<p>{TEXT}</p><div>{'tag, ' * 30}</div>", TEXT),
    "the same list inside the article": (f"<article><p>{TEXT}</p><p>{'tag, ' * 30}</p></article>", f"{TEXT}\n{('tag, ' * 30).strip()}"),
    "an empty drawing": (f"<p>{TEXT}</p><svg/><p>{TEXT}</p>", f"{TEXT}\n{TEXT}"),
    "a stray quote in a tag": (f'<p>{TEXT}<img alt=5" tall></p>', TEXT),
    "a greater-than sign in a value": (f'<p>{TEXT}<img alt="a > b"></p>', TEXT),
    "a link around whole blocks": (f'<article><p>{TEXT}</p></article><a href="/next"><div>{TEXT}</div></a>', TEXT),
    "a link that is never closed": (f'<div><a name="top"><p>{TEXT}</p></div>', TEXT),
    "nothing but menu, advert and footer": (f'<nav>Home</nav><div class="ad">Buy now</div><footer>{TEXT}</footer>', ""),
    "no text": ("<p> </p>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected
