SELECT run, oid, event_id, name, time_ns FROM listings WHERE schedule = 'steady'
