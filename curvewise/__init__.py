"""Interest-rate risk analytics on Spark.

Loads and cleans daily yield histories for many curves at once, fits level,
slope and curvature factors per curve, calibrates factor shocks, values books
of bonds and swaps, and reprices every position under every shock with its
profit and loss split into duration, convexity and residual parts.
"""

__version__ = "0.1.0"
