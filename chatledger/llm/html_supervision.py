"""Generate weakly supervised training examples for the block labeller.

Pages with semantic article markup are labelled from that markup. Their text is also reused in
synthetic layouts, to cover kinds of boilerplate that a sample may lack. The semantic markup is then
often masked, so that the model also learns to identify the article from structure and context.
"""

from collections.abc import Iterator, Sequence
from random import Random

from chatledger.llm.html_blocks import CONTENT, FURNITURE, Block, Element, leaf_blocks

_CONTENT_TAGS = {"article", "main"}
_BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "label",
    "menu",
    "nav",
    "select",
}
# Placeholder text used when the sample contains no article text.
_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()

Example = tuple[list[Block], list[bool]]


def generate_training_examples(
    pages: Sequence[str], layouts: int, seed: int = 0
) -> Iterator[Example]:
    """Yield original and masked versions of each page with article markup, then ``layouts`` synthetic pages."""
    rng, article_words = Random(seed), []
    for blocks in map(leaf_blocks, pages):
        labels = [is_marked_as_article(block.path) for block in blocks]
        if any(labels):
            article_words += [
                word
                for block, label in zip(blocks, labels)
                if label
                for word in block.text.split()
            ]
            yield blocks, labels
            yield _mask_semantic_markup(blocks, rng), labels
    generator = _LayoutGenerator(rng, article_words or _FILLER_WORDS)
    for _ in range(layouts):
        blocks = leaf_blocks(generator.page())
        labels = [is_marked_as_article(block.path) for block in blocks]
        yield (
            _mask_semantic_markup(blocks, rng) if rng.random() < 0.5 else blocks
        ), labels


def is_marked_as_article(path: tuple[Element, ...]) -> bool:
    """Return whether the markup places a block inside a content element and outside any boilerplate."""
    in_content = in_boilerplate = False
    for element in path:
        is_headline = in_content and element.tag == "header" and path[-1].tag == "h1"
        if element.tag == "main":
            in_content, in_boilerplate = True, False
        elif (
            element.role == FURNITURE
            or element.tag in _BOILERPLATE_TAGS
            and not is_headline
        ):
            in_boilerplate = True
        elif element.role == CONTENT or element.tag in _CONTENT_TAGS:
            in_content = True
    return in_content and not in_boilerplate


def _mask_semantic_markup(blocks: list[Block], rng: Random) -> list[Block]:
    """Replace all or about half of the page's semantic elements with generic ones."""
    mask_rate = rng.choice([1, 1, 0.5])
    replacements = {}
    for element in dict.fromkeys(element for block in blocks for element in block.path):
        is_semantic = element.tag in (_CONTENT_TAGS | _BOILERPLATE_TAGS) - {
            "button",
            "form",
            "label",
            "select",
        }
        replacements[element] = (
            Element("div" if is_semantic else element.tag)
            if rng.random() < mask_rate
            else element
        )
    return [
        block._replace(path=tuple(map(replacements.get, block.path)))
        for block in blocks
    ]


class _LayoutGenerator:
    """Generates random page layouts with accurate semantic markup, filled with the given words."""

    def __init__(self, rng: Random, words: list[str]):
        self._random, self._prose = rng, words

    def page(self) -> str:
        columns = [
            self._article() + self._some(self._comments, self._teasers),
            self._some(self._sidebar),
        ]
        self._random.shuffle(columns)
        template = self._random.choice(
            [
                "{}{}",
                "<div>{}{}</div>",
                "<table><tr><td>{}</td><td>{}</td></tr></table>",
            ]
        )
        top = self._some(self._notice, self._header, self._menu, self._advert)
        bottom = self._some(
            self._advert, self._form, self._footer, self._footer, self._notice
        )
        return self._within(top + template.format(*columns) + bottom, "body", "div")

    def _article(self) -> str:
        headline = self._random.choice(
            ["<h1>{}</h1>"] * 3 + ["<header><h1>{}</h1></header>", "<h2>{}</h2>", ""]
        )
        builders = [self._paragraph] * 10 + [self._insert] * 3 + [self._advert]
        body = "".join(
            self._random.choice(builders)() for _ in range(self._random.randint(0, 12))
        )
        body = self._within(
            self._paragraph() + body,
            "body",
            "body",
            "div",
            "section",
            "div class=content",
        )
        boilerplate = self._some(
            self._menu,
            self._comments,
            self._sidebar,
            self._form,
            self._footer,
            chance=0.1,
        )
        article = headline.format(self._words(2, 12)) + body + boilerplate
        article = self._within(article, "article", "article", "main", "div class=post")
        return self._within(article, "body", "body", "main")

    def _paragraph(self) -> str:
        link = self._some(lambda: f" <a>{self._words(1, 3)}</a> ", chance=0.15)
        return f"<p>{self._words(1, 6)} {link}{self._sentence(self._random.choice([4, 30, 60, 200]))}</p>"

    def _insert(self) -> str:
        items = [self._words(1, 15) for _ in range(self._random.randint(2, 4))]
        return self._random.choice(
            [
                self._within(self._words(2, 9), "h2", "h3", "h4"),
                self._within(
                    self._sentence(40), "blockquote", "pre", "div", "figcaption", "body"
                ),
                self._within(self._paragraph(), "blockquote", "figure", "section"),
                self._within("<li>" + "<li>".join(items), "ul", "ol"),
                "<table><tr><td>" + "<td>".join(items) + "</table>",
            ]
        )

    def _links(self, max_words: int) -> str:
        links = [
            f"<a>{self._words(1, max_words)}</a>"
            for _ in range(self._random.randint(2, 6))
        ]
        return self._random.choice(
            [" | ".join(links), *["<ul><li>" + "<li>".join(links) + "</ul>"] * 2]
        )

    def _menu(self) -> str:
        return self._within(self._links(2), "nav", "nav", "menu", "div class=menu")

    def _header(self) -> str:
        site_name = self._within(self._words(1, 4), "h1", "div", "a")
        return self._within(
            site_name + self._some(self._remark, self._menu),
            "header",
            "div class=header",
        )

    def _footer(self) -> str:
        copyright_notice = self._within(f"&copy; {self._sentence(20)}", "p", "body")
        return self._within(
            self._some(self._menu, self._remark) + copyright_notice,
            "footer",
            "div class=footer",
        )

    def _advert(self) -> str:
        return self._within(
            self._within(self._sentence(25), "a", "p", "body"), "div class=ad", "aside"
        )

    def _notice(self) -> str:
        button = self._some(lambda: self._within(self._words(1, 2), "button", "a"))
        return self._within(self._remark() + button, "div class=notice", "dialog")

    def _form(self) -> str:
        fields = (
            f"<label>{self._words(1, 4)}</label><button>{self._words(1, 2)}</button>"
        )
        options = self._some(lambda: f"<select><option>{self._words(1, 2)}</select>")
        return self._within(
            self._some(self._heading, self._remark) + options + fields, "form"
        )

    def _teasers(self) -> str:
        return self._within(
            self._heading() + self._links(9), "aside", "div class=related"
        )

    def _sidebar(self) -> str:
        widgets = self._some(self._heading, self._remark, self._teasers, self._advert)
        return self._within(widgets or self._links(6), "aside", "div class=sidebar")

    def _comments(self) -> str:
        comment_tag = self._random.choice(["div class=comment", "article", "li"])
        author_tag = self._random.choice(["div", "b"])
        comments = [
            self._within(
                self._within(self._words(1, 3), author_tag) + self._paragraph(),
                comment_tag,
            )
            for _ in range(self._random.randint(1, 4))
        ]
        return self._within(
            self._some(self._heading) + "".join(comments),
            "section id=comments",
            "div id=comments",
        )

    def _heading(self) -> str:
        return self._within(self._words(1, 3), "h2", "h3", "h4")

    def _remark(self) -> str:
        return f"<p>{self._sentence(40)}</p>"

    def _sentence(self, max_words: int) -> str:
        return self._words(1, max_words) + self._random.choice([".", ".", ".", ""])

    def _words(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._prose))
        count = self._random.randint(min_words, max_words)
        return " ".join(
            self._prose[index % len(self._prose)]
            for index in range(start, start + count)
        )

    def _some(self, *builders, chance: float = 0.5) -> str:
        return "".join(
            builder() for builder in builders if self._random.random() < chance
        )

    def _within(self, inner_html: str, *start_tags: str) -> str:
        """Wrap ``inner_html`` in a tag chosen at random from ``start_tags``. ``body`` adds no nesting level."""
        start_tag = self._random.choice(start_tags)
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
