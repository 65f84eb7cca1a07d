"""Models trained on the posts: classifiers, an entity tagger, topics and related terms."""
