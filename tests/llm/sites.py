"""Generate synthetic web pages with known main content from randomly combined common sections."""

from random import Random

from tests.llm.corpus import generate_text

# Markup styles, from most to least informative about the page structure.
STYLES = ("semantic", "named", "opaque", "bare")

# The semantic tag and common class names for each page section.
_SECTION_MARKUP = {
    "header": ("header", "header site-header top masthead"),
    "menu": ("nav", "menu nav links topnav mainmenu"),
    "footer": ("footer", "footer site-footer bottom pagefooter"),
    "sidebar": ("aside", "sidebar rail right-col secondary"),
    "notice": ("div", "cookie-notice consent banner cookiebar"),
    "advert": ("div", "ad advert sponsored adslot promo-box"),
    "comments": ("section", "comments discussion feedback usercomments"),
    "comment": ("article", "comment reply item msg"),
    "related": ("aside", "related more-stories teasers"),
    "article": ("article", "post entry-content story main-text content"),
    "main": ("main", "main container wrap primary"),
}


class _SiteGenerator:
    def __init__(self, style: str, rng: Random):
        self.style = style
        self.random = rng
        self.lines = []
        self.names = {
            section: rng.choice(classes.split())
            for section, (_, classes) in _SECTION_MARKUP.items()
        }
        self.paragraph_tag = rng.choices(["p", "div"], [5, 1])[0]
        self.title_tag = rng.choices(["h1", "h2"], [5, 1])[0]
        if style == "opaque":
            self.names = {
                section: f"x{rng.randrange(10**6)}" for section in _SECTION_MARKUP
            }

    def maybe(self, markup: str, probability: float = 0.5) -> str:
        return markup if self.random.random() < probability else ""

    def words(self, min_words: int, max_words: int) -> str:
        return generate_text(
            self.random, self.random.randint(min_words, max_words), "bb"
        )

    def content(self, min_words: int, max_words: int, suffix: str = "") -> str:
        self.lines.append(self.words(min_words, max_words) + suffix)
        return self.lines[-1]

    def part(self, section: str, inner_html: str) -> str:
        tag = _SECTION_MARKUP[section][0] if self.style == "semantic" else "div"
        has_class = self.style != "bare" and tag in ("div", "section")
        class_attr = f' class="{self.names[section]}"' if has_class else ""
        return f"<{tag}{class_attr}>{inner_html}</{tag}>"

    def links(self, max_words: int = 2) -> str:
        labels = (self.words(1, max_words) for _ in range(self.random.randint(3, 8)))
        return f"<ul>{''.join(f'<li><a href=/x>{label}</a></li>' for label in labels)}</ul>"

    def advert(self) -> str:
        ad_html = f"<a href=/buy><img src=a.png>{self.words(4, 12)}</a>"
        if self.style in ("semantic", "named"):
            ad_html = self.random.choice([ad_html, f"<p>{self.words(4, 60)}.</p>"])
        return self.part("advert", self.maybe("<div>Advertisement</div>") + ad_html)

    def paragraph(self, tag: str = "") -> str:
        text_specs = [
            (12, 90, "."),
            (1, 8, "."),
            (1, 30, ""),
            (1, 9, " cookies."),
            (1, 4, " © 2024"),
        ]
        words = self.content(
            *self.random.choices(text_specs, [32, 4, 4, 1, 1])[0]
        ).split(" ")
        split_index = self.random.randint(0, len(words) * 2 // 3)
        markup = self.random.choice(["{}", "{}", "<em>{}</em>", "<a href=/y>{}</a>"])
        text = f"{markup.format(' '.join(words[:split_index]))}\n  {' '.join(words[split_index:])}"
        tag = tag or self.paragraph_tag
        return f"<{tag}>{text}</{tag}>"

    def insert(self) -> str:
        def render_row() -> str:
            return "<tr>" + "".join(f"<td>{self.content(1, 3)}</td>" for _ in range(2))

        def render_list_item() -> str:
            return f"<li><b>{self.content(2, 4)}</b>{self.paragraph()}</li>"

        renderers = [
            lambda: f"<h2>{self.content(2, 6)}</h2>",
            lambda: f"<h2><a href=#part>{self.content(2, 6)}</a></h2>",
            lambda: f"<ul><li>{self.content(2, 12)}<li>{self.content(2, 12)}</ul>",
            lambda: f"<ul>{''.join(self.paragraph('li') for _ in range(4))}</ul>",
            lambda: f"<dl><dt>{self.content(1, 3)}</dt>{self.paragraph('dd')}</dl>",
            lambda: self.paragraph("blockquote"),
            lambda: f"<ol>{render_list_item()}{render_list_item()}{render_list_item()}</ol>",
            lambda: f"<blockquote>{self.paragraph()}</blockquote>",
            lambda: f"<pre><code>{self.content(3, 9)}</code></pre>",
            lambda: f"<table>{render_row()}{render_row()}{render_row()}</table>",
            lambda: f"<figure><img src=b.png><figcaption>{self.content(3, 9)}</figure>",
            lambda: f"<section><h2>{self.content(2, 6)}</h2>{self.paragraphs(3)}</section>",
            lambda: f"<div>{self.paragraphs(4)}</div>",
            lambda: self.part("related", f"<h3>{self.words(1, 3)}</h3>{self.links(9)}"),
            lambda: "<div>Subscribe to our newsletter</div>",
            self.advert,
        ]
        return self.random.choice(renderers)()

    def paragraphs(self, max_paragraphs: int) -> str:
        return "".join(
            self.paragraph() for _ in range(self.random.randint(1, max_paragraphs))
        )

    def article(self) -> str:
        title = f"<{self.title_tag}>{self.content(3, 9)}</{self.title_tag}>"
        body = self.paragraphs(3)
        for _ in range(self.random.randint(0, 3)):
            body += self.insert() + self.paragraphs(2)
        layouts = [
            self.part("article", title + body),
            title + self.part("article", body),
        ]
        layouts.append(self.part("article", f"<div>{title}</div><div>{body}</div>"))
        layouts.append(self.part("article", title + body + self.comments()))
        return self.random.choice(layouts)

    def comments(self) -> str:
        template = self.random.choice(
            [
                "<b>{name}</b><p>{text}</p>",
                "<h4>{name}</h4><p>{text}</p><a href=#reply>{name}</a>",
                "<div><a href=/u>{name}</a> 12.03.2024</div><div>{text}</div>",
                "<p>{text}</p><div>{name}, 2024-03-12</div>",
                "<p><a href=/u>{name}</a>: {text}</p>",
            ]
        )
        posts = (
            self.part(
                "comment",
                template.format(name=self.words(1, 2), text=f"{self.words(5, 120)}."),
            )
            for _ in range(self.random.randint(1, 8))
        )
        return self.part(
            "comments", self.maybe(f"<h3>{self.words(1, 2)}</h3>") + "".join(posts)
        )

    def page(self) -> str:
        logo = self.random.choice(["<h1>{}</h1>", "<a href=/>{}</a>"]).format(
            self.words(1, 3)
        )
        header = self.part("header", logo + self.maybe(f"<p>{self.words(3, 9)}</p>"))
        header += self.part("menu", self.links())
        notice = self.part("notice", f"<p>{self.words(15, 50)}.</p><button>OK</button>")
        about = self.maybe(f"<h3>{self.words(1, 2)}</h3><p>{self.words(20, 80)}.</p>")
        form = f"<form><p>{self.words(8, 30)}.</p><input><button>Go</button></form>"
        related = self.part("related", f"<h3>{self.words(1, 3)}</h3>{self.links(9)}")
        after_article = (
            self.maybe(related) + self.maybe(self.comments(), 0.7) + self.maybe(form)
        )
        columns = [self.part("main", self.article() + after_article)]
        columns.append(self.maybe(self.part("sidebar", about + self.links(5))))
        self.random.shuffle(columns)
        columns_html = self.random.choice(["{}", "<div>{}</div>"]).format(
            "".join(columns)
        )
        footer = self.part(
            "footer", f"<p>{self.words(5, 40)}.</p>{self.maybe(self.links())}"
        )
        return f"<body>{self.maybe(notice)}{header}{self.maybe(self.advert())}{columns_html}{footer}</body>"


def random_page(style: str, rng: Random) -> tuple[str, str]:
    """Return a random page's HTML in one of the `STYLES`, and its expected article text."""
    generator = _SiteGenerator(style, rng)
    return generator.page(), "\n".join(generator.lines)
