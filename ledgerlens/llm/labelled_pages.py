"""Pages that the main-text model learns from, made up for this purpose.

Elements marked ``data-off`` are not part of the article, nor is anything in
them. All others are, or hold parts of it. The texts are placeholders; only the
markup matters.
"""

SENTENCE = "The committee met again on Tuesday, and its members agreed on a plan for the harbour. "
LONG, SHORT = SENTENCE * 3, "Read the plan"
LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "World", "Sport", "Contact"))

# Names that sites give to parts outside the article, and tags that say the same.
OUTSIDE_NAMES = """ad ads advert advertisement adsense sponsor sponsored promo promotion banner menu navbar navigation nav
breadcrumb breadcrumbs pagination pager sidebar widget rail footer copyright legal masthead topbar toolbar notice alert cookie
cookies consent gdpr popup modal overlay newsletter subscribe subscription signup login share sharing social comment comments
respond replies disqus discussion related recommended recommendations popular trending tags search form hidden complementary
contentinfo""".split()
OUTSIDE_TAGS = "nav aside footer form".split()

PAGES = [
    f"""<body><nav data-off><ul>{LINKS}</ul></nav><div class="ad" data-off>{SENTENCE}</div><article><h1>{SHORT}</h1>
    <p>{LONG}<p>{SENTENCE}</article><footer data-off>{SENTENCE}</footer></body>""",
    f"""<body><header data-off><div class="logo">Daily</div><div class="menu"><ul>{LINKS}</ul></div></header><main>
    <h1>{SHORT}</h1><p>{LONG}</p><div class="advert" data-off><p>{SENTENCE}</p></div><p>Yes.</p><ul><li>{SENTENCE}</li>
    <li>One</li></ul><section class="comments" data-off><h2>Comments</h2><div class="comment"><p>{LONG}</p></div>
    </section></main><aside data-off><h3>Related</h3><p>{SENTENCE}</p></aside><footer data-off><p>{SHORT}</p></footer></body>""",
    f"""<body><div id="cookie-notice" class="banner" data-off><p>{SENTENCE}</p><button>OK</button></div><div class="top-menu
    navbar" data-off>{LINKS}</div><div id="wrapper"><div id="sidebar" class="sidebar widget" data-off><h3>Popular</h3><ul>
    {LINKS}</ul><p>{SENTENCE}</p></div><div id="content" class="post entry"><h1>{SHORT}</h1><div class="post-body"><p>{LONG}</p>
    <blockquote>{SENTENCE}</blockquote><table><tr><td>Year</td><td>12</td></tr></table><p>{SHORT}</p></div>
    <div class="share social" data-off>{LINKS}</div></div></div><div id="footer" class="copyright legal" data-off><p>{SENTENCE}</p></div></body>""",
    f"""<body><div role="banner" class="site-header" data-off><p>{SHORT}</p></div><div role="navigation" data-off><a href="/">Home</a>
    </div><div role="main"><h2>{SHORT}</h2><p>{SENTENCE}</p><form data-off><p>{SENTENCE}</p><label>Mail</label></form><p>{LONG}</p>
    <div class="newsletter subscribe signup" data-off><p>{SENTENCE}</p></div><figure><figcaption>{SHORT}</figcaption></figure><pre>x = 1</pre>
    <div id="comments" class="comment-list replies discussion" data-off><article class="comment reply"><p>{LONG}</p></article></div></div>
    <div role="complementary" data-off><p>{LONG}</p></div><div role="contentinfo" data-off>{SENTENCE}</div></body>""",
    f"""<body><p>{LONG}</p><p>{SENTENCE}</p><div><p>{SHORT}</p></div><div class="notice alert consent gdpr cookie cookies" data-off>
    {SENTENCE}</div><div class="ads sponsored promo promotion advertisement banner-ad" data-off><p>{SENTENCE}</p></div></body>""",
    f"""<body><div class="breadcrumbs breadcrumb" data-off><a href="/">Home</a></div><article class="story article"><header><h1>{SHORT}</h1>
    </header><p>{LONG}</p><aside class="related recommended" data-off><p>{SENTENCE}</p></aside><div class="notice" data-off><p>{SENTENCE}</p></div>
    <p>{SENTENCE}</p><div class="text"><p>{SHORT}</p></div><nav class="pagination pager" data-off>{LINKS}</nav></article><div class="popup modal
    overlay" data-off><p>{LONG}</p></div><div data-off><p>{SENTENCE}</p></div><section data-off><p>{LONG}</p></section></body>""",
    f"""<body><div class="page container"><div class="main-content"><h1>{SHORT}</h1><p>{SENTENCE}</p><ol><li>{SHORT}</li><li>{SENTENCE}</li></ol>
    <section><h2>{SHORT}</h2><p>{LONG}</p></section><div class="tags toolbar" data-off>{LINKS}</div></div><div class="right-rail rail" data-off>
    <p>{LONG}</p></div><div class="menu" data-off><p>{SENTENCE}</p></div><div class="footer" data-off>{SENTENCE}</div></div></body>""",
    f"""<body><div class="outer"><div><h1>{SHORT}</h1><div><p>{LONG}</p><div>{SENTENCE}</div></div><section><p>{SHORT}</p></section></div>
    <div class="intro"><div><span>{SENTENCE}</span></div></div></div></body>""",
    f"""<body><article><div class="body"><div>{LONG}</div><div class="row"><div class="column"><p>{SHORT}</p></div></div><section id="part">
    <div><p>{SENTENCE}</p></div><section><div>{SHORT}</div></section></section></div><div><div><p>{SHORT}</p></div></div></article></body>""",
    f"""<body><main><section><h2>{SHORT}</h2><div>{SENTENCE}</div><div><ul><li><div>{SHORT}</div></li></ul></div></section><div class="grid"><div>
    <p>{SENTENCE}</p><p><a href="/x">{SHORT}</a></p></div></div><p><span class="lead">{SENTENCE}</span><a href="/y">{SHORT}</a></p></main></body>""",
]

for part, end in [(f'div class="{n}"', "div") for n in OUTSIDE_NAMES] + [(t, t) for t in OUTSIDE_TAGS]:
    PAGES.append(f"<body><article><p>{LONG}</p><{part} data-off><p>{SENTENCE}</p></{end}><div><p>{SHORT}</p></div></article></body>")
    PAGES.append(f"<body><{part} data-off>{SENTENCE}</{end}><div><h1>{SHORT}</h1><p>{LONG}</p></div></body>")
for part, end in [('div class="header"', "div"), ('div id="page-header"', "div"), ("header", "header")]:
    PAGES.append(f"<body><{part} data-off><p>{SHORT}</p></{end}><article><{part}><h1>{SHORT}</h1></{end}><p>{LONG}</p></article></body>")
    PAGES.append(f"<body><{part} data-off><a href='/'>{SHORT}</a></{end}><div><p>{LONG}</p></div></body>")
