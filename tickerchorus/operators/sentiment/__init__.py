"""Three lexicon-based sentiment models, each scoring a comment between -1 and 1.

=============  ==============================  ===========================================
Model          Score column                    Best for
=============  ==============================  ===========================================
``dictionary`` ``normalized_sentiment_score``  formal financial writing
``valence``    ``compound``                    social media, with emphasis and negation
``polarity``   ``polarity_score``              general prose
=============  ==============================  ===========================================
"""

from tickerchorus.operators.sentiment.scoring import (
    MODELS,
    Scorer,
    TickerScorer,
    hits_column,
    model_scores,
    score_columns,
    score_comments,
)

__all__ = [
    "MODELS",
    "Scorer",
    "TickerScorer",
    "hits_column",
    "model_scores",
    "score_columns",
    "score_comments",
]
