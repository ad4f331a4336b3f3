"""DataFrame operators: cleaning, features, marts, exploration, measures,
approximate statistics and the star-influencer model."""
