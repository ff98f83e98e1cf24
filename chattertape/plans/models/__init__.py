"""Full and daily incremental builds of the data models: staged posts, mentions and marts."""
