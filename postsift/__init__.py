"""postsift: a Spark-native analytics engine for social-media posts.

Raw landings (flat CSV exports and nested search response pages) are
normalised into a star of posts, users, mentions, links, hashtags and
annotations, labelled with four text classifiers, loaded into a
partitioned warehouse and summarised by dashboard reports. Every step is a
DataFrame transformation planned by Catalyst; see README.md for the map.
"""

__all__ = ["session", "schemas"]
