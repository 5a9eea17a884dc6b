"""Default study parameters. Every job and operator accepts overrides."""

COMMUNITIES = ("stocks", "wallstreetbets")
FIRST_MONTH = (2024, 1)
LAST_MONTH = (2024, 6)

# Placeholder bodies that the forum uses for deleted or removed comments.
TOMBSTONES = ("[deleted]", "[removed]")
DELETED_AUTHOR = "[deleted]"
# A usable body is longer than this many code points.
SHORT_BODY_LENGTH = 10

SAMPLE_FRACTION = 0.07
SAMPLE_SEED = 30

MIN_MENTIONS = 10
TOP_K = 15
MAX_HOLDINGS = 15
SMOOTHING = 1.0

INITIAL_CAPITAL = 10_000.0
BENCHMARKS = ("SPY", "QQQ", "SMH", "XLK")

# Letters, common words and forum slang that look like symbols but rarely refer to the stock.
# Used when a job has no custom exclusion list.
EXCLUDED_SYMBOLS = tuple("""
    GL A B C D E F G H I J K L M N O P Q R S T U V W X Y Z
    OPEN RDDT SNAP LINK GO RH IRS RSI EU UK ICE IP CRE MS UI OS MAN
    NOW ON OR SI SO SEE SUN WAS YOU UP PM WTF IMO PC TV DM OC LOVE DD OP AI
    ALL AM AND ARE AS AT BE BEST BY CAN DO FOR HAS IT BB
    """.split())

# ML jobs train on earlier months and are evaluated from this month onward.
HOLDOUT_START_MONTH = (2024, 7)

# Maximum files per micro-batch, which limits the work lost if a stream stops while processing a backlog.
FILES_PER_BATCH = 10_000
