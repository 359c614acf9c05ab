"""Small web pages whose content is marked, to train the extraction of main text.

The pages are made up for training.  ``keep`` marks the element whose text is
the article; ``drop`` marks parts inside it that aren't.  Both count for all
elements inside.  The marks are removed before a page's features are read.
``trailing-text`` stands for text after the end of a page.
"""

_P = "<p>Some sentences of the article, long enough to be read as a text of its own and not as a label.</p>"
_LINKS = "<ul><li><a href='/a'>News</a></li><li><a href='/b'>Sport</a></li><li><a href='/c'>City</a></li></ul>"
_TEXT = "<h1>Headline</h1>" + _P + "<p>More of <b>the</b> article with <a href='/x'>a link</a> and <em>stress</em>.</p>"
_LIST = "<h2>Part</h2><ul><li>First point of the article</li><li>Second point</li></ul><blockquote><p>Said someone.</p></blockquote>"
_TABLE = "<table><tr><th>Year</th><td>12</td></tr></table><figure><img src='a.png'><figcaption>A view</figcaption></figure><pre>code</pre>"
_HEAD = "<head><title>Headline</title><meta charset='utf-8'><style>p{}</style><script>run()</script></head>"
_COMMENTS = "<h3>Comments</h3><ol><li><p>I read this and do not agree with it at all, says a reader.</p></li><li><p>Nice.</p></li></ol>"
_FORM = "<form><label>Mail</label><input><select><option>One</option></select><textarea>Write</textarea><button>Send</button></form>"

_WHOLE_PAGES = (
    f"<html>{_HEAD}<body><nav>{_LINKS}</nav><div class='ad'>Buy this now.</div><article keep>{_TEXT}</article>"
    "<footer>&copy; Paper &middot; Imprint</footer></body></html><trailing-text>Page made in 2 seconds.</trailing-text>",
    f"<html>{_HEAD}<body><header><a href='/'>Paper</a><nav>{_LINKS}</nav></header><main keep>{_TEXT}{_LIST}</main>"
    f"<aside class='sidebar'><h3>Most read</h3>{_LINKS}</aside><footer><p>All rights reserved by the paper.</p></footer></body></html>",
    f"<html>{_HEAD}<body><div class='cookie-notice'><p>We use cookies to make this site work for you.</p><button>Accept</button></div>"
    f"<div id='menu'>{_LINKS}</div><div class='content' keep>{_TEXT}{_P}{_P}</div><section class='comments'>{_COMMENTS}</section></body></html>",
    f"<html>{_HEAD}<body><article keep>{_TEXT}<div class='advert' drop><p>Save money with this offer today.</p></div>{_P}"
    f"<aside drop><p>Read also</p>{_LINKS}</aside>{_LIST}</article><div id='comments'>{_COMMENTS}{_FORM}</div></body></html>",
    f"<html>{_HEAD}<body><div class='header'><h1>Paper</h1></div><div class='post-body' keep>{_TEXT}{_TABLE}{_P}</div>"
    f"<div class='footer'><p>Contact and imprint of the paper.</p></div></body></html><trailing-text>Served by host 7</trailing-text>",
    f"<html>{_HEAD}<body><div role='banner' class='notice'>Service is down tonight.</div><nav>{_LINKS}</nav><article keep>"
    f"<header><h1>Headline</h1><p>By someone</p></header><section>{_P}{_LIST}</section><footer drop>Tags: a, b</footer>"
    f"<section class='comments' drop>{_COMMENTS}</section></article><footer>{_LINKS}</footer></body></html>",
    f"<html>{_HEAD}<body><div class='page'><div class='sidebar'><p>About this paper and the people who write it.</p>{_LINKS}</div>"
    f"<div id='main' keep><h1>Headline</h1><div>{_P}</div><div><p>Next.</p></div></div></div><div class='newsletter'>{_FORM}</div></body></html>",
    f"<html>{_HEAD}<body><main><nav class='breadcrumb'>{_LINKS}</nav><article keep><h1>Headline</h1><b>{_P}{_P}</b><i>Note</i><span>Text</span></article>"
    f"<div class='related'><h3>Related</h3>{_LINKS}</div><div class='promo'><p>Our offer for you this week.</p></div></main></body></html>",
    f"<html>{_HEAD}<body><div class='banner'>Breaking</div><div class='article-text' keep>{_TEXT}<form drop>Vote <button>Yes</button></form>{_P}</div>"
    f"<div class='share'><a href='/s'>Share</a></div><div class='comment-list'><div class='comment'><p>A reader's long opinion on the article.</p></div></div></body></html>",
    f"<html>{_HEAD}<body><nav>{_LINKS}</nav><h1 keep>Headline</h1><p keep>Plain page with its text right in the body.</p><p keep>Another one.</p>"
    "<footer>Imprint</footer><noscript>Please turn scripts on.</noscript></body></html><trailing-text>End of page</trailing-text>",
    f"<html>{_HEAD}<body><div class='topbar'>{_LINKS}</div><div class='story' keep>{_TEXT}{_P}<div class='sponsored' drop><p>Paid for by our "
    f"partner.</p></div>{_P}</div><div id='disqus_thread' class='disqus'><p>What the writer leaves out is the price of it all.</p></div></body></html>",
    f"<html>{_HEAD}<body><div class='entry-content' keep>{_TEXT}{_LIST}<div class='subscribe-box' drop><p>Get our letter in your mail every "
    f"morning.</p></div>{_P}</div><div class='reader-responses' id='respond'><p>I was there and saw it with my own eyes.</p></div></body></html>",
    f"<html>{_HEAD}<body><div class='gdpr consent'><p>You agree that we store data about your visit.</p></div><div class='wrapper'><div class='text' "
    f"keep>{_TEXT}{_TABLE}</div><div class='discussion'><div class='reply'><p>Thanks for this long and careful reply.</p></div></div></div></body></html>",
    f"<html>{_HEAD}<body><section class='hero advertisement'><p>The new car is here, try it now.</p></section><section class='body' keep>{_TEXT}{_P}"
    f"<div class='newsletter signup' drop><p>Join our readers and never miss a story.</p></div></section><section class='feedback'>{_COMMENTS}</section></body></html>",
    f"<html>{_HEAD}<body><div class='alert'><p>This page moves to a new address soon.</p></div><div class='story-text' keep><div>{_P}{_P}</div><div>{_LIST}</div>"
    f"</div><div class='author-box'><p>She has written for the paper for years.</p></div><div class='user-comments'><p>Not true at all, I think.</p></div></body></html>",
    f"<html>{_HEAD}<body><div class='content' keep>{_TEXT}<div class='paywall' drop><p>Become a member to support our work.</p></div><div class='sponsor' drop>"
    f"<p>Cheap flights for everyone.</p></div><div class='disqus' drop><p>First! And what a fine text this is.</p></div></div><div class='legal'><p>Terms of use.</p></div></body></html>",
)

#: Class names of parts that are no article: adverts, notices, offers to readers, readers' comments, and what surrounds an article.
_ASIDE_NAMES = (
    "ad advert advertisement banner promo sponsor sponsored partner alert consent cookie gdpr notice privacy donate membership newsletter "
    "paywall signup subscribe subscription comment comments discussion disqus feedback reaction reply respond responses author breadcrumb "
    "footer header legal menu nav recommended related share sidebar social tags toolbar widget").split()
#: Class names of articles.
_ARTICLE_NAMES = "article content entry main post story text body".split()


def _page_with(aside: str, other: str, article: str) -> str:
    """A page with one such part inside the article, and another one after it."""
    return (f"<html>{_HEAD}<body><nav>{_LINKS}</nav><div class='{article}' keep>{_TEXT}<div class='{aside}' drop><p>A sentence that looks like "
            f"any other one.</p></div>{_P}{_LIST}</div><div class='{other}'><div><p>One more of these sentences.</p></div></div></body></html>")


LABELLED_PAGES = _WHOLE_PAGES + tuple(
    _page_with(name, _ASIDE_NAMES[k - 7], _ARTICLE_NAMES[k % len(_ARTICLE_NAMES)]) for k, name in enumerate(_ASIDE_NAMES))
