"""DataFrame-in, DataFrame-out operators: cleansing, summaries, quality rules, change-feed handling,
sketches, clustering, classification and sampling."""
