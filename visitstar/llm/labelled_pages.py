"""Labelled web pages that the main-text model is trained on.

The pages are invented; their layouts follow common site designs.  ``data-main``
marks an element whose text belongs to the article.  ``data-main="no"`` marks a
part inside it that does not.  The model never sees these attributes.
"""

PAGES = [
    """<html><body><header class="site-header"><a href="/">Daily Courier</a></header>
<nav><ul><li><a href="/w">World</a></li><li><a href="/s">Sport</a></li></ul></nav>
<article data-main><h1>River bridge opens after repairs</h1><p>The old bridge opened again on Monday.</p>
<p>Work took nine months, and the town paid for most of it, said the mayor.</p>
<p>Short.</p></article><footer>&copy; Daily Courier. Terms and privacy.</footer></body></html>""",
    """<html><body><div id="top-menu"><a href="/a">Home</a> <a href="/b">Blog</a></div>
<div class="ad">Buy two lamps and get a third lamp free this week only.</div>
<main data-main><h1>How to prune roses</h1><p>Cut above a bud that faces outward.</p>
<div class="advert" data-main="no">Sponsored: garden shears at half price.</div>
<p>Remove dead wood first, then shape the plant.</p><ul><li>Use sharp tools.</li><li>Work on a dry day.</li></ul></main>
<aside class="sidebar"><h3>Popular</h3><ul><li><a href="/1">Ten herbs</a></li></ul></aside>
<footer><p>Contact us by letter. All rights reserved.</p></footer></body></html>""",
    """<html><body><div class="cookie-notice"><p>We use cookies to improve this site. Accept?</p></div>
<div class="header"><h2>Tech notes</h2></div><div class="content" data-main><h1>Sorting on disk</h1>
<p>When data exceeds memory, sort runs and merge them.</p><pre>sort -m a b</pre>
<blockquote>Merging reads each run once.</blockquote><p>That is all.</p></div>
<div class="comments"><h3>Comments</h3><div class="comment"><p>Great article, thanks for the clear words!</p></div>
<div class="comment"><p>I disagree with the second part of this text.</p></div></div>
<form class="search"><label>Search this site</label></form></body></html>""",
    """<html><body><nav class="breadcrumb"><a href="/">Start</a> <a href="/n">News</a></nav>
<article data-main><header><h1>Council votes on budget</h1></header><p>The council met late on Tuesday.</p>
<p>Eleven members voted for the plan and four against it.</p><h2>What comes next</h2><p>A second vote follows in May.</p>
<section id="comments" data-main="no"><h4>Reader comments</h4><p>Taxes are too high already.</p><p>Well done.</p></section>
</article><aside><p>Subscribe to our newsletter for more stories like this one.</p></aside>
<footer><ul><li><a href="/t">Terms</a></li></ul><p>Published by the press office.</p></footer></body></html>""",
    """<html><body><div id="nav"><ul><li><a href="/x">One</a></li><li><a href="/y">Two</a></li><li><a href="/z">Three</a></li></ul></div>
<div class="post" data-main><h1>A walk by the sea</h1><p>We left before dawn.</p><p>The wind was cold and the sand was hard,
so we walked fast until the sun came up over the pier.</p></div>
<div class="related"><h3>You may also like</h3><p><a href="/q">A walk in the hills</a></p></div>
<div class="promo">Members save ten per cent on all books.</div><div id="footer">Hosted with care since long ago.</div></body></html>""",
    """<html><body><nav><ul><li><a href="/p">Produkte</a></li><li><a href="/k">Kontakt</a></li></ul></nav>
<div class="ad">Jetzt bestellen und sparen, nur heute.</div><article data-main><h1>Das Museum am Fluss</h1>
<p><b>Das Haus zeigt alte Karten und Schiffe.</b></p><p>Es ist jeden Tag offen.</p><table><tr><td>Montag</td><td>zehn Uhr</td></tr></table></article>
<footer>&copy; museum.example &middot; Impressum und Datenschutz, alle Rechte vorbehalten.</footer></body></html>""",
    """<html><body><header><h1>Le journal</h1><p>Toute la ville en un coup d'oeil</p></header>
<section class="article-body" data-main><h2>La place du marché</h2><p>Les marchands arrivent à six heures.</p>
<p>Le pain se vend vite, et le fromage aussi, dit une cliente.</p></section>
<section class="newsletter"><form><p>Recevez notre lettre chaque matin.</p></form></section>
<div class="share"><a href="/f">Partager</a></div><footer><p>Mentions légales.</p></footer></body></html>""",
    """<html><body><nav><a href="/i">Inicio</a></nav><div class="banner">Oferta de verano: dos por uno.</div>
<article data-main><h1>El mercado viejo</h1><p>Abre los martes.</p><p>Las frutas llegan del valle, y los vecinos compran temprano.</p>
<ol><li>Naranjas.</li><li>Higos.</li></ol></article><aside class="widget"><h3>El tiempo</h3><p>Sol y viento.</p></aside>
<footer>Aviso legal y condiciones de uso.</footer></body></html>""",
    """<html><body><div class="alert notice"><p>This page has moved. Please update your bookmarks.</p></div>
<div id="main-content" data-main><h1>Cleaning a violin</h1><p>Wipe the strings after playing.</p>
<p>Never use water on the varnish, because it leaves marks that are hard to remove.</p><h3>Rosin</h3><p>Use little.</p></div>
<div class="sidebar"><p>About the author: she repairs instruments in a small workshop.</p></div>
<div class="comment-list"><ul><li><p>My teacher said the same thing years ago.</p></li></ul></div>
<div class="menu"><a href="/m">More guides</a></div></body></html>""",
    """<html><body><table><tr><td class="menu"><a href="/1">Index</a><br><a href="/2">Links</a></td>
<td class="text" data-main><h1>Notes on tides</h1><p>The moon pulls the water.<p>Two high tides come each day.<p>Storms add to them.</td></tr></table>
<p class="copyright">Copyright of the harbour office.</p></body></html>""",
    """<html><body><nav><ul><li><a href="/l">List</a></li></ul></nav><div class="ad">Fast trains, low fares, book now.</div>
<article data-main><h1>Odd text</h1><p>aa%% bb## cc&amp;&amp; dd$$ ee** ff%% gg## hh&amp;&amp;</p><p>ONE!! TWO!! THREE!! FOUR!!</p>
<p>left | right | up | down |</p><p>A</p><p>Released under the MIT License.</p><p>Write to someone@mail.example now.</p></article>
<footer>&copy; pages.example &middot; One more line of words.</footer></body></html>""",
    """<html><body><header role="banner"><p>Sign in or register to save articles.</p></header>
<article class="story" data-main><h1>Late frost harms orchards</h1><figure><figcaption>Blossom at night.</figcaption></figure>
<p>Growers lit fires between the rows.</p><div class="ad-slot" data-main="no"><p>Advertisement</p></div>
<p>Losses differ by valley, and a full count will take weeks.</p></article>
<div class="respond"><form><p>Leave a reply. Your address stays private.</p></form></div>
<div class="footer-links"><a href="/h">Help</a></div></body></html>""",
    """<html><body><nav><ul><li><a href="/c">Culture</a></li><li><a href="/r">Recipes</a></li></ul></nav>
<article data-main><h1>Who owns a recipe?</h1><p>Copyright covers the words, not the cookies.</p>
<p>A baker may subscribe to a newsletter, bake what it describes and sell the result.</p><p>All rights reserved, says the cover.</p>
<p>A judge saw it otherwise.</p><p>Copyright ended long ago.</p></article><div class="ad">Advertisement: flour by the sack.</div>
<footer>&copy; Kitchen Review. All rights reserved.</footer></body></html>""",
    """<html><body><div><a href="/">Front page</a> | <a href="/old">Older entries</a></div>
<div data-main>The well behind the mill was dug by hand, and it took two men a whole summer to reach water.<br><br>
It never ran dry.</div><div data-main>In the autumn of the flood the water rose to the rim, and the miller's family
carried sacks of grain up to the loft by candle light.</div><div>Made with a text editor</div></body></html>""",
]
