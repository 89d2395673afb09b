"""Main text of web pages by composite text density.

Pages are read into a small element tree without scripts, styles, comments and elements that
are furniture by their tag, role or class. A class or id that only mentions furniture
("menu-design") counts if most of the element's text is link text. A form is furniture if it is mostly fields or holds
little of the page's text; a form around a page's content is a container like any other. Each remaining element gets a density: characters
per tag, raised where little of the text is link text. The element whose children have the
largest summed density is the article; elements beside it that are at least as dense as the
sparsest element between it and the page's body, and headings, belong to it too.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*+>"
    r"|<(?P<broken>/?[a-z][^>]*+)(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|[^\s>]+))?""")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACES = re.compile(r"\s+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that end when one of the listed elements begins.
_ENDED_BY = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"]),
}
_FURNITURE_TAGS = frozenset(
    "head nav aside button select svg canvas object audio video map menu dialog footer header".split()
)
_FURNITURE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split()
)
#: Parts of class names and ids that mark furniture.
_FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored banner promo promotion cookie cookies consent "
    "gdpr notice sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header masthead comment "
    "comments disqus share sharing social related recommended newsletter subscribe subscription popup modal "
    "overlay widget pagination pager toolbar login signup".split()
)
#: What may stand beside such a part in the name of furniture, as in "site-header-inner".
_BESIDE = frozenset(
    "site page global top bottom left right primary secondary mobile desktop sticky fixed box list wrapper wrap "
    "container section block area bar item items inner outer slot unit panel row column form posts articles links "
    "link button buttons icons text message policy body title count thread reply".split()
)
#: Elements that hold running text; their names say what the text is about.
_TEXT_TAGS = _INLINE | frozenset("p h1 h2 h3 h4 h5 h6".split())
#: Class names that mark content, whatever else the element is called.
_CONTENT_NAMES = frozenset("article content main story entry post".split())
#: "has-sidebar" describes the page around a sidebar, not the sidebar.
_DESCRIBING = frozenset("has with without no".split())
_HEADINGS = frozenset(["h1", "h2", "h3"])
_KEPT_TAGS = frozenset(["html", "body", "main", "article"])
_FIELDS = frozenset(["input", "select", "button", "textarea"])
#: A form with less text a field, or a smaller share of the page's text, is furniture.
_FIELD_CHARS, _FORM_SHARE = 50, 0.1


class _Form:
    """What a form holds outside of furniture."""

    def __init__(self, element: _Element, outer: _Form | None) -> None:
        self.element, self.outer = element, outer
        self.chars = self.fields = 0
        self.article = False


class _Element:
    __slots__ = ("tag", "parent", "form", "children", "chars", "tags", "link_chars", "link_tags", "dropped", "density", "total")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        outer = parent.form if parent is not None else None
        self.form = _Form(self, outer) if tag == "form" and not dropped else outer
        self.children: list[_Element] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _is_furniture(tag: str, rest: str, parent: _Element) -> bool | None:
    """Whether an element is furniture; None if its name only hints at it."""
    if tag in _KEPT_TAGS:
        return False
    if tag in ("header", "footer"):  # an article's own header holds its title
        return tag == "footer" or not _inside_article(parent)
    if tag in _FURNITURE_TAGS:
        return True
    if not rest or "=" not in rest and "hidden" not in rest.lower():
        return False
    names: list[str] = []
    for name, value in _ATTRIBUTE.findall(rest):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and "display:none" in value.replace(" ", "").lower():
            return True
        if name == "role" and value.lower() in _FURNITURE_ROLES:
            return True
        if name in ("class", "id"):
            names += value.split()
    if tag in _TEXT_TAGS or not _CONTENT_NAMES.isdisjoint(names):
        return False
    parts = [{part.lower() for part in _PART.findall(name)} for name in names]
    named = [words for words in parts if words & _FURNITURE_WORDS and not words & _DESCRIBING]
    if any(words <= _FURNITURE_WORDS | _BESIDE for words in named):
        return True
    return None if named else False


def _attributes(rest: str) -> list[tuple[str, str]]:
    return [(name.lower(), value.strip("\"'").lower()) for name, value in _ATTRIBUTE.findall(rest)]


def _inside_article(element: _Element | None) -> bool:
    while element is not None:
        if element.tag in ("article", "main"):
            return True
        element = element.parent
    return False


def _parse(html: str) -> tuple[_Element, list[tuple[_Element, int, str]]]:
    """The element tree, and the page's texts with their element and block number."""
    root = current = _Element("html", None, False)
    texts: list[tuple[_Element, int, str]] = []
    forms: list[_Form] = []
    hinted: dict[_Element, list[int]] = {}
    block = position = 0
    for token in _TOKEN.finditer(html):
        if token.start() > position and not current.dropped:
            texts.append((current, block, html[position : token.start()]))
        position = token.end()
        tag = token["tag"]
        if tag is None:
            if current.form is not None and not current.dropped and (token["raw"] or "").lower() == "textarea":
                current.form.fields += 1
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            block += 1
        if tag == "br" and not current.dropped:
            texts.append((current, block, " "))
        if token["close"]:
            open_element = current
            while open_element is not None and open_element.tag != tag:
                open_element = open_element.parent
            if open_element is not None and open_element.parent is not None:
                current = open_element.parent
            continue
        if tag in ("html", "body") and any(tag == x.tag for x in (root, *root.children)):
            continue
        if tag not in _INLINE:  # a block ends an open paragraph; items and cells end each other
            above = current
            while above.parent is not None and (above.tag in _INLINE or above.tag == "p"):
                if above.tag == "p":
                    current = above.parent
                    break
                above = above.parent
            if tag in _ENDED_BY.get(current.tag, ()):
                current = current.parent
                if tag in _ENDED_BY.get(current.tag, ()):
                    current = current.parent
        furniture = current.dropped or _is_furniture(tag, token["rest"], current)
        element = _Element(tag, current, bool(furniture))
        if furniture is None:
            hinted[element] = [0, 0]
        current.children.append(element)
        if tag == "form" and not element.dropped:
            forms.append(element.form)
        if current.form is not None and not current.dropped:
            if tag in _FIELDS and ("type", "hidden") not in _attributes(token["rest"]):
                current.form.fields += 1
            elif tag in ("article", "main"):
                current.form.article = True
        if tag not in _VOID and not token["rest"].endswith("/"):
            current = element
    if position < len(html) and not current.dropped:
        texts.append((current, block, html[position:]))
    if hinted:
        texts = _without_link_lists(hinted, texts)
    return root, _outside_furniture(forms, texts) if forms else texts


def _without_link_lists(
    hinted: dict[_Element, list[int]], texts: list[tuple[_Element, int, str]]
) -> list[tuple[_Element, int, str]]:
    """Drop those of the ``hinted`` elements whose text is link text for the most part."""
    above: dict[_Element, tuple[list[_Element], bool]] = {}
    for element, _, text in texts:
        if element not in above:
            inside, linked, at = [], False, element
            while at is not None:
                linked |= at.tag == "a"
                if at in hinted:
                    inside.append(at)
                at = at.parent
            above[element] = inside, linked
        inside, linked = above[element]
        for at in inside:
            hinted[at][0] += len(text.strip())
            hinted[at][1] += len(text.strip()) * linked
    for element, (chars, links) in hinted.items():
        element.dropped = 2 * links > chars
    return [own for own in texts if not any(at.dropped for at in above[own[0]][0])]


def _outside_furniture(forms: list[_Form], texts: list[tuple[_Element, int, str]]) -> list[tuple[_Element, int, str]]:
    """Drop the forms that are furniture; returns the texts outside of them."""
    page = 0
    for element, _, text in texts:
        page += len(text.strip())
        if element.form is not None:
            element.form.chars += len(text.strip())
    for form in reversed(forms):  # inner ones first
        if form.chars < max(_FIELD_CHARS * form.fields, _FORM_SHARE * page) and not form.article:
            form.element.dropped = True
        elif form.outer is not None:
            form.outer.chars += form.chars
            form.outer.fields += form.fields
            form.outer.article |= form.article
    for form in forms:
        form.element.dropped |= form.outer is not None and form.outer.element.dropped
    return [own for own in texts if own[0].form is None or not own[0].form.element.dropped]


def _measure(root: _Element, texts: list[tuple[_Element, int, str]]) -> list[_Element]:
    """Fill in counts and densities; returns the kept elements, parents first."""
    for element, _, text in texts:
        element.chars += len(text.strip())
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack.extend(child for child in reversed(element.children) if not child.dropped)
    for element in reversed(order):
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.tags + 1
        if element.parent is not None:
            above = element.parent
            above.chars += element.chars
            above.tags += element.tags + 1
            above.link_chars += element.link_chars
            above.link_tags += element.link_tags
    page = max(root.chars, 1)
    for element in reversed(order):
        chars, tags = element.chars, max(element.tags, 1)
        if chars:
            links, link_tags = max(element.link_chars, 1), max(element.link_tags, 1)
            plain = max(chars - element.link_chars, 1)
            base = chars / plain * element.link_chars + root.link_chars / page * chars + e
            free = chars / links * tags / link_tags  # high where little of the text is link text
            element.density = chars / tags * max(log(free), 0) / log(base)
        if element.parent is not None:
            element.parent.total += element.density
    return order


def main_text(html: str) -> str:
    """The article's blocks, white space collapsed, joined by blank lines; empty if none."""
    root, texts = _parse(html)
    if not any(text.strip() for _, _, text in texts):
        return ""
    order = _measure(root, texts)
    best = max(order, key=lambda element: element.total or element.density)
    above = best
    while above is not None:  # a marked-up article is taken whole
        if above.tag == "article":
            best = above
        above = above.parent
    path, above = set(), best
    limit = best.density
    while above is not None:
        path.add(above)
        if above.tag != "html":
            limit = min(limit, above.density)
        above = above.parent
    chosen = {best}
    if best.tag != "article":
        chosen |= {
            child for element in path - {best} for child in element.children
            if not child.dropped and child not in path
            and (child.density >= limit or child.tag in _HEADINGS)
        }
    inside: dict[_Element | None, bool] = {None: False}
    for element in order:
        inside[element] = element in chosen or inside[element.parent]
    blocks: dict[int, list[str]] = {}
    for element, block, text in texts:
        if inside[element]:
            blocks.setdefault(block, []).append(text)
    joined = (_SPACES.sub(" ", unescape("".join(parts))).strip() for parts in blocks.values())
    return "\n\n".join(text for text in joined if text)
