SELECT unnest(range(50, 101))::INTEGER AS threshold
