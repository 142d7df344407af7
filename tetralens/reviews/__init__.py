"""Text mining of restaurant reviews: sentiment, complaints, topics and aspect mentions.

Restaurant names are matched exactly, and reviews with identical text are not deduplicated.
"""
