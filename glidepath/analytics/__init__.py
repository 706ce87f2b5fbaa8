"""Analytics built on the models: traffic patterns, flights, holds and congestion."""
