"""reelhouse: a movie-catalogue warehouse built from Spark DataFrame jobs.

Daily CSV drops of a movie catalogue are landed, merged into a raw table,
typed, split into link tables, kept as type-2 history and shaped into a star
schema with leaderboards and data-quality rules on top.
"""
