"""Analytics on silver events: trends, audience, catalogue, funnels, baskets, paths and bots."""
