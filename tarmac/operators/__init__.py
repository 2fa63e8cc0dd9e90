"""DataFrame -> DataFrame analyses: traffic, mean delays, rankings, best legs,
itineraries, sketches, route network and the arrival-delay model."""
