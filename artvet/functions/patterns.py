"""Patterns and constants that decide which rows come out.

All regular expressions are in Spark's (Java) dialect. Unescaped dots are
deliberate: they match any character, as the catalogue queries always have.
A leading ``(?s)^(.*?)`` limits a replacement to the first match, since
``regexp_replace`` otherwise replaces every match.
"""

# Link type names used by the selections.
COVER_ART_LINK = "cover art link"
DOWNLOAD_FOR_FREE = "download for free"
PURCHASE_FOR_DOWNLOAD = "purchase for download"
CC_DOWNLOAD = "creative commons licensed download"
LICENSE = "license"
AMAZON_ASIN_TYPE_ID = 77
DIGITAL_MEDIA = "Digital Media"
JAMENDO_LABEL_ID = 433
PRESENCE_ABSENT = "absent"

# Candidate URL filters, one per provider selection.
URL_CDBABY = r"^http://cdbaby.com/"
URL_LIVEWEB = r"^http://liveweb.archive.org/.*.jpg$"
URL_WEB_ARCHIVE = r"(?i)^http://web.archive.org/web/.*.jpg$"
URL_ARCHIVE_ITEM = r"(?i)^http://(www.)?archive.org/download/.*.jpe?g$"
URL_JAMENDO = r"^http://www.jamendo.com/"
URL_BEATPORT = r"^http://www.beatport.com/"
URL_ITUNES = r"^https?://itunes.apple.com/"
URL_AMAZON = r"amazon.cn"

# Rewrites of a stored URL: pattern, then replacement.
CDBABY_IMAGE = (r"(?s)^(.*?)http://cdbaby.com/cd/(.)(.)(.*)",
                r"$1http://images.cdbaby.name/$2/$3/$2$3$4.jpg")
LIVEWEB_PREFIX = (r"^http://liveweb.archive.org/", "")
JAMENDO_CATALOG_PREFIX = (r"^http://www.jamendo.com/(album/|list/a)", "")
ARCHIVE_BARE_HOST = (r"(?s)^(.*?)http://archive.org/", r"$1http://www.archive.org/")
ARCHIVE_DETAILS_PAGE = (r"(?s)^(.*?)http://www.archive.org/download/([^/]+)/.*",
                        r"$1http://www.archive.org/details/$2")
ARCHIVE_ITEM_ROUTE = r"^http://www\.archive.org/download/([^/]+)/"
ARCHIVE_DOWNLOADS = "http://archive.org/download/"
ARCHIVE_LISTING_URL = r"^http://archive\.org/download/([^/]+)/\1_files\.xml\z"

# Resolver routes, tested in this order against a manifest URL.
ROUTE_MAGNATUNE = r"^http://magnatune.com/artists/albums/([0-9a-z-]+)/$"
ROUTE_JAMENDO = r"^http://www\.jamendo\.com/(?:album/|list/a)(([0-9]{0,3})([0-9]{3}))$"
ROUTE_BEATPORT = r"^http://www.beatport.com/release/[a-z0-9-]+/([0-9]+)$"
ROUTE_ITUNES = r"^https?://itunes.apple.com/(?:([a-z]{2})/)?album/(?:[a-z0-9.-]+/)?id([0-9]+)$"
ROUTE_AMAZON = r"^http://www.amazon.cn/gp/product/[0-9A-Z]{10}$"

BEATPORT_API_PREFIX = "http://api.beatport.com/catalog/3/beatport/release?id="
ITUNES_LOOKUP_PREFIX = "http://itunes.apple.com/lookup?id="

# Extraction from fetched documents (group 1).
MAGNATUNE_OG_IMAGE = r'<meta property="og:image" content="(.*?)"/>'
MAGNATUNE_FULL_SIZE = (r"(?s)^(.*?)cover_600.jpg", r"$1cover.jpg")
ITUNES_LARGE = (r".100x100-75.jpg$", ".600x600-75.jpg")
ITUNES_FEATURES_FULL = (r"(?s)^(.*?).600x600-75.jpg", r"$1.jpg")
# Amazon page markers, best first; the last is greedy, so it takes the last
# src on the first line holding prodImageCell.
AMAZON_MARKERS = (
    r'"hiResImage":"([^"]+)"',
    r'"originalLargeImage":"([^"]+)"',
    r'"largeImage":"([^"]+)"',
    r'(?d)prodImageCell.*src="([^"]+)"',
)
# Possessive, so that a URL with thousands of modifiers needs no deep recursion.
AMAZON_SIZE_MODIFIERS = (r"\.(_[A-Z]{2}[0-9]{3,})++_\.jpg$", ".jpg")
URL_BASENAME = r"(?s)/([^/]+)\z"

# A number in decimal notation, as JSON or as text.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# What may precede the root element of an XML document and cannot stand inside another one.
XML_PROLOG = r"^\x{FEFF}?(<\?xml\s[^>]*\?>)?\s*(<!DOCTYPE\s[^>\[]*(\[[^\]]*\]\s*)?>)?"

# Archive item listings: files that are skipped, and classes by extension.
LISTING_SKIP_SOURCES = ("derivative", "metadata")
LISTING_SKIP_FORMAT = "Metadata"
LISTING_SKIP_NAME = r"_rules.conf$"
LISTING_SKIP_EXTENSIONS = (r"(?i)\.(txt|rtf|doc|sfv|nfo|md5|torrent|cue|diz|nml"
                           r"|m3u|pls|avi|mpg|swf|wmv|mov)$")
LISTING_MUSIC = r"(?i)\.(mp3|flac|wav|ogg|shn)$"
LISTING_IMAGE = r"(?i)\.(jpg|gif|bmp|png|psd|jpeg|pdf)$"
LISTING_ARCHIVE = r"(?i)\.(zip|rar|7z)$"

# Artwork type names and their ids.
ART_TYPE_IDS = {
    "Front": 1, "Back": 2, "Booklet": 3, "Medium": 4, "Obi": 5,
    "Spine": 6, "Track": 7, "Other": 8, "Tray": 9, "Sticker": 10,
}
FRONT_TYPE_ID = 1

# MD5 digests of known placeholder images (a free-download site's and a store's).
PLACEHOLDER_MD5S = ("1276407237f71cf969456063cfb56c61", "a0a7dd97e35ecd6b5092fb56e418de3c")
# A store's placeholder rendition URL; a release whose widest rendition is this has no art.
PLACEHOLDER_RENDITION_URL = "http://geo-media.beatport.com/image/5245821.jpg"

# JPEG frame-header markers (start of frame) and markers that carry no length.
JPEG_SOF_MARKERS = (0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF)
JPEG_SOS_MARKER = 0xDA
JPEG_NO_LENGTH_MARKERS = (0x01, 0xD0, 0xD1, 0xD2, 0xD3, 0xD4, 0xD5, 0xD6, 0xD7, 0xD8, 0xD9)

DEFAULT_MAX = 100
