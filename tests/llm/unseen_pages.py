"""Synthetic holdout pages that mimic various publishing systems. None informed feature design or the training pages.

Main content blocks are marked with [[double brackets]]. Placeholders: `P` is a main content paragraph,
`X` a boilerplate paragraph, `T` plain text, and `L` a list of links.
"""

import re
from itertools import count

from tests.llm.corpus import generate_text

LAYOUTS = {
    "wiki": """
        <div id=mw-page-base></div><div id=content class=mw-body role=main><h1 id=firstHeading>[[Kalomi river]]</h1>
        <div id=bodyContent><div id=siteSub>From the free reference</div><div id=jump-to-nav><a href=#n>Jump to navigation</a></div>
        <div class=mw-parser-output>{P}{P}<div id=toc class=toc><h2>Contents</h2>{L}</div><h2>[[Course]]</h2>{P}{P}
        <h3>[[Upper valley]]</h3>{P}<h2>[[Wildlife]]</h2>{P}<ul><li>[[Otter]]<li>[[Grey heron]]</ul></div>
        <div class=printfooter>Retrieved from the archive</div><div id=catlinks>{L}</div></div></div>
        <div id=mw-navigation><h2>Navigation menu</h2><div id=mw-head>{L}{L}</div><div id=mw-panel>{L}</div></div>
        <div id=footer><ul><li>This page was last edited on 3 May.<li>Text is available under a free licence.</ul>{L}</div>""",
    "utility classes": """
        <div id=root><div class="flex h-16 items-center">{L}</div><div class="mx-auto max-w-2xl px-4">
        <h1 class="text-4xl font-bold">[[What I learned from bees]]</h1><div class="flex gap-2 text-sm"><a href=/u>Ada</a> 7 min read</div>
        <div class="prose prose-lg">{P}{P}<h2>[[The first hive]]</h2>{P}<blockquote>[[Bees do not read books.]]</blockquote>{P}</div></div>
        <div class="bg-gray-50 py-8"><h2>More from Ada</h2><div><a href=/a>Winter feeding</a>{X}</div><div><a href=/b>Swarms</a>{X}</div></div>
        <div class="border-t">{L}</div></div>""",
    "regions and fields": """
        <div class=dialog-off-canvas-main-canvas><header id=header><div class="region region-header">{L}</div></header>
        <div id=main-wrapper><main id=content><div class="region region-content"><div id=block-page-title><h1>[[Road works in June]]</h1></div>
        <article class="node node--type-article"><footer class=node__meta>Submitted by clerk on Monday</footer>
        <div class=node__content><div class="field field--name-body">{P}{P}{P}</div><div class="field field--name-field-tags"><h3>Tags</h3>{L}</div>
        <section class="field field--name-comment comment-wrapper"><article class="comment js-comment"><footer>Bo</footer>{X}</article></section>
        </div></article></div></main><div id=sidebar-first><div class=block><h2>Opening hours</h2>{X}</div></div></div><footer>{L}</footer></div>""",
    "hosted blog": """
        <div class=header-outer><h1 class=title><a href=/>Slow stitches</a></h1><p class=description>A quilting diary</p></div>
        <div class=main-outer><div class=column-center-outer><div class="post hentry"><h3 class="post-title entry-title">[[Blue squares]]</h3>
        <div class="post-body entry-content">[[{T}]]<br><br>[[{T}]]<br><br>[[More next week!]]</div>
        <div class=post-footer>Posted by Mo at <a href=/t>9:14</a></div></div>
        <div class=comments id=comments><h4>2 comments:</h4><dl><dt>Li said...<dd>{X}<dt>Jo said...<dd>{X}</dl></div>
        <div class=blog-pager>{L}</div></div><div class=column-right-outer><h2>About me</h2>{X}<h2>Archive</h2>{L}</div></div>
        <div class=footer-outer>Simple theme. All pictures are mine.</div>""",
    "documentation": """
        <div class=wy-grid-for-nav><nav class=wy-nav-side>{L}{L}</nav><section class=wy-nav-content-wrap><div class=wy-nav-content>
        <div role=navigation><ul class=wy-breadcrumbs><li><a href=/>Docs</a><li>Installing</ul></div>
        <div role=main class=document><section id=installing><h1>[[Installing]]</h1>{P}<section id=from-source><h2>[[From source]]</h2>{P}
        <div class=highlight-bash><pre>[[make install]]</pre></div><div class="admonition warning"><p class=admonition-title>[[Warning]]</p>{P}</div>
        </section><section id=login-options><h2>[[Login options]]</h2>{P}</section></section></div>
        <footer><div class=rst-footer-buttons>{L}</div><p>&copy; Copyright the authors.</p>Built with a theme.</footer></div></section></div>""",
    "newspaper": """
        <div class=gdpr-overlay><p>We and our partners process your data.</p></div><header>{L}</header><div class=ticker>Breaking: <a href=/b>Bridge shut</a></div>
        <main><article><div class=kicker><a href=/s>Economy</a></div><h1>[[Mill to hire fifty]]</h1><p class=standfirst>[[{T}]]</p>
        <div class=article__byline>By <a href=/r>R. Osei</a></div><div class=article__body>{P}{P}<div class=ad-slot>Advertisement</div>{P}
        <aside class=pullquote>We need hands.</aside>{P}{P}</div><div class=article__share>{L}</div></article>
        <section class=most-read><h2>Most read</h2>{L}</section></main><footer>{L}{X}</footer>""",
    "nested tables": """
        <center><table><tr><td colspan=2><font size=5>The Model Railway Club</font></td></tr><tr><td valign=top>
        <a href=1>Home</a><br><a href=2>Layouts</a><br><a href=3>Join</a></td><td><table><tr><td><h2>[[Our spring show]]</h2>{P}{P}{P}</td></tr></table>
        </td></tr><tr><td colspan=2><small>You are visitor number 10442. Last updated in March.</small></td></tr></table></center>""",
    "grid framework": """
        <nav class="navbar navbar-expand">{L}</nav><div class=container><div class=row><div class=col-md-8><h1 class=mt-4>[[Fixing a bicycle chain]]</h1>
        <p class=text-muted>Posted on 2 April</p>{P}{P}<ol><li>[[Turn the bicycle over.]]<li>[[Lift the chain on to the cog.]]</ol>{P}
        <div class="card my-4"><h5 class=card-header>Leave a Comment:</h5><form><textarea></textarea></form></div>
        <div class="media mb-4"><h5>Pat</h5>{X}</div><div class="media mb-4"><h5>Sol</h5>{X}</div></div>
        <div class=col-md-4><div class=card><h5>Categories</h5>{L}</div><div class=card><h5>Side note</h5>{X}</div></div></div></div>
        <footer class="py-5 bg-dark"><p>Copyright the workshop</p></footer>""",
    "recipe": """
        <header class=site-header>{L}</header><div class=site-inner><main class=content><article class="post type-post category-soups">
        <header class=entry-header><h1 class=entry-title>[[Leek soup]]</h1><p class=entry-meta>5 May by Noor</p></header>
        <div class=entry-content>{P}{P}<div class=recipe-card><h2>[[Ingredients]]</h2><ul><li>[[3 leeks]]<li>[[2 potatoes]]<li>[[1 l stock]]</ul>
        <h2>[[Method]]</h2><ol><li>[[{T}]]<li>[[{T}]]</ol></div></div></article>
        <div class=entry-comments><h3>Reader Interactions</h3><ol><li><b>Em</b>{X}<li><b>Vi</b>{X}</ol></div></main>
        <aside class=sidebar><h3>Hello!</h3>{X}</aside></div>""",
    "public body": """
        <div class=cookie-banner><h2>Cookies on this site</h2>{X}</div><a class=skip-link href=#m>Skip to main content</a><header>{L}</header>
        <div class=width-container><div class=phase-banner>This is a new service.</div><main id=m><div class=grid-row><div class=grid-column-two-thirds>
        <h1>[[Renew a fishing permit]]</h1>{P}<h2>[[What you need]]</h2><ul><li>[[your old permit]]<li>[[a bank card]]</ul><div class=inset-text>[[{T}]]</div>{P}</div>
        <div class=grid-column-one-third><h2>Related content</h2>{L}</div></div></main></div><footer><h2>Support links</h2>{L}</footer>""",
    "german portal": """
        <div id=kopf><div id=logo>Stadtanzeiger</div>{L}</div><div id=rumpf><div id=inhalt><h1>[[Neuer Radweg eröffnet]]</h1>{P}{P}
        <div class=anzeige>Jetzt zwei Monate gratis lesen!</div>{P}<div id=leserbriefe><h3>Leserbriefe</h3><div><b>Uwe</b>{X}</div><div><b>Eva</b>{X}</div></div></div>
        <div id=spalte><h3>Wetter</h3><p>Morgen sonnig, 21 Grad.</p>{L}</div></div><div id=fuss>{L}<p>Alle Rechte vorbehalten.</p></div>""",
    "unspaced script": """
        <div class=l-header>{L}</div><div class=l-wrap><div class=l-main><h1 class=c-ttl>[[春の山歩き]]</h1><div class=p-entry__body>
        <p>[[朝早く家を出て、川沿いの道を二時間ほど歩きました。山の上にはまだ雪が残っていました。]]</p><p>[[頂上でお弁当を食べ、午後には温泉に寄って帰りました。]]</p>
        <h2>[[持ち物]]</h2><p>[[水と地図と雨具を忘れないでください。]]</p></div><ul class=c-sns><li><a href=/s>共有</a></ul></div>
        <div class=l-side><h3>人気の記事</h3>{L}</div></div><div class=l-footer>© 山の会</div>""",
}


def labelled(layout: str) -> tuple[str, list[str]]:
    """Fill a layout with generated text and return its HTML and main content blocks."""
    seeds = count()
    templates = {
        "P": "<p>[[{}]]</p>",
        "X": "<p>{}</p>",
        "T": "{}",
        "L": "<ul>" + "<li><a href=/>Sa ti</a>" * 5 + "</ul>",
    }

    def render_placeholder(placeholder: re.Match) -> str:
        seed = next(seeds)
        return templates[placeholder[1]].format(
            generate_text(
                seed, 8 * (2 + seed * 5 % (7 if placeholder[1] == "P" else 3))
            )
        )

    annotated_html = re.sub(r"\{([PXTL])\}", render_placeholder, layout)
    return re.sub(r"\[\[|\]\]", "", annotated_html), re.findall(
        r"\[\[(.*?)\]\]", annotated_html
    )
