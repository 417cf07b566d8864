"""HTML reading on hand-made pages: the documented selectors and malformed markup."""

from shelfmark.functions import html as H

DETAIL = """
<ul class="breadcrumb"><li><a>Home</a></li><li><a>Books</a></li><li><a>Poetry</a></li></ul>
<h1>Salt &amp; <em>Stone</em></h1>
<p class="price_color">£51.77</p>
<p class="star-rating Three"></p>
<table><tr><th>Type</th><td>Book</td></tr><tr><th>UPC</th><td>k001</td></tr></table>
<p class="price_color">£9.99</p>
"""

LISTING = """
<h3><a href="a_1/index.html">A</a></h3>
<h3><a href="../../../b_2/index.html">B</a></h3>
<h3><span><a href="ignored.html">C</a></span></h3>
"""


def test_detail_page_fields():
    assert H.book_fields(H.parse(DETAIL)) == ("Salt & Stone", "Poetry", "Three", "£51.77", "k001")


def test_listing_links_direct_children_only():
    assert H.listing_links(H.parse(LISTING)) == ["a_1/index.html", "../../../b_2/index.html"]


def test_listing_keeps_repeats_and_skips_missing_href():
    page = '<h3><a href="x">1</a></h3><h3><a>no href</a></h3><h3><a href="x">1</a></h3>'
    assert H.listing_links(H.parse(page)) == ["x", "x"]


def test_missing_elements_give_none():
    page = "<p class='price_color'>£1.00</p><table><tr><th> UPC </th><td>k</td></tr></table>"
    title, genre, rating, price, upc = H.book_fields(H.parse(page))
    assert (title, genre, rating, price, upc) == (None, None, None, "£1.00", None)


def test_rating_needs_second_token():
    page = '<p class="star-rating"></p>'
    assert H.book_fields(H.parse(page))[2] is None


def test_malformed_markup_is_read_leniently():
    page = "<div><h1>Caf&eacute; <b>Noir</h1></div></span><p class='star-rating  Five extra'>"
    fields = H.book_fields(H.parse(page))
    assert fields[0] == "Café Noir"
    assert fields[2] == "Five"


def test_upc_takes_first_following_td():
    page = "<tr><td>before</td><th>UPC</th><span>x</span><td>after</td><td>late</td></tr>"
    assert H.book_fields(H.parse(page))[4] == "after"


def test_none_page():
    assert H.book_fields(H.parse(None)) == (None,) * 5
    assert H.listing_links(H.parse(None)) == []


def test_odd_declarations_do_not_end_the_page():
    # Deliberately malformed markup, made up for the test.
    for odd in ("<![x[ y ]]>", "<![ never closed <p>", "<![endif]>"):
        assert H.title_of(H.parse(f"<div>{odd}<h1>Title</h1></div>")) == "Title"
