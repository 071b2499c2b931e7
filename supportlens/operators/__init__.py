"""DataFrame building blocks: curation, joins, labeling, features, models, sketches and threads."""
