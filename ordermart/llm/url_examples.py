"""A small labelled table of web addresses to start the URL filter from: 1 marks addresses to block.

All sites are invented. Every site appears with several subdomains, endings and
paths, the same for both labels, so that only the site's name tells them apart.
"""

WANTED_SITES = """
daily-news city-library history-museum garden-club cooking-school travel-guide weather-report science-lab
music-academy art-gallery book-shop film-review football-club bike-repair family-doctor public-health dental-care
university college primary-school town-council tax-office law-firm post-office train-times bus-company airport
hotel-booking mountain-hikes river-cruise camping national-park zoo aquarium bird-watching dog-training horse-riding
bakery coffee-roasters restaurant wine-cellar farm-market furniture hardware-store shoe-maker tailor jeweller
photo-studio print-shop web-design software-docs open-source data-science math-help language-course dictionary
encyclopedia poetry theatre orchestra dance-studio chess-club knitting pottery woodwork solar-power recycling
charity church volunteers housing job-board savings-bank insurance accountants architects engineers
""".split()

BLOCKED_SITES = """
casino poker-room slot-machines roulette blackjack-online sports-betting jackpot lottery-tickets bingo-bonus
gambling-tips pharmacy-discount viagra-online pills steroids-shop weight-loss-pills miracle-cure porn porn-tube
sex-cams escorts adult-dating adult-films nude-photos xxx-movies webcam-girls banner-ads ad-server popup-ads
click-tracker tracking-pixel paid-clicks spam spam-mailer link-exchange buy-backlinks buy-followers phishing-kit
malware-download warez keygen cracked-software pirated-movies torrent-games payday-loans instant-credit forex-signals
crypto-giveaway get-rich-quick free-gift-cards fake-watches fake-passports free-ringtones
""".split()

_STARTS = ("", "www.", "m.", "blog.")
_ENDS = (".example.com/en/{}", ".example.org/en/{}/", ".example.net/fr/{}.html", ".example.org/de/{}", ".example.net/es/{}?ref=x")


def labelled_urls() -> list[tuple[str, int]]:
    return [
        (f"https://{start}{site}{end.format(37 * i % 1000)}", label)
        for label, sites in enumerate((WANTED_SITES, BLOCKED_SITES))
        for i, site in enumerate(sites)
        for start in _STARTS
        for end in _ENDS
    ]
