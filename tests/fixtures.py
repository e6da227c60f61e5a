"""Hand-written inputs with known results (all rows are made up for the tests)."""

# Segment lines covering plain trips, speeding, replacement, midnight, bad fields and malformed lines.
GOLDEN_LINES = [
    "1,'2010-03-01 10:02:00',37.63,-122.379,'M','2010-03-01 10:03:00',37.64,-122.379,'E'",
    "1,'2010-03-01 10:00:00',37.61,-122.379,'E','2010-03-01 10:01:00',37.62,-122.379,'M'",
    "1,'2010-03-01 10:01:00',37.62,-122.379,'M','2010-03-01 10:02:00',37.63,-122.379,'M'",
    "2,'2010-03-01 11:00:00',37.62,-122.379,'E','2010-03-01 11:01:00',37.62,-122.379,'M'",
    "2,'2010-03-01 11:01:00',37.62,-122.379,'M','2010-03-01 11:02:00',37.70,-122.379,'M'",
    "2,'2010-03-01 11:02:00',37.70,-122.379,'M','2010-03-01 11:03:00',37.71,-122.379,'E'",
    "2,'2010-03-01 11:10:00',37.62,-122.379,'E','2010-03-01 11:11:00',37.72,-122.379,'M'",
    "2,'2010-03-01 11:11:00',37.72,-122.379,'M','2010-03-01 11:12:00',37.82,-122.379,'E'",
    "3,'2010-03-01 23:00:00',37.50,-122.379,'E','2010-03-01 23:01:00',37.51,-122.379,'M'",
    "3,'2010-03-01 23:58:00',37.59,-122.379,'E','2010-03-01 23:59:00',37.60,-122.379,'M'",
    "3,'2010-03-01 23:59:00',37.60,-122.379,'M','2010-03-02 00:01:00',37.62,-122.379,'M'",
    "3,'2010-03-02 00:01:00',37.62,-122.379,'M','2010-03-02 00:03:00',37.64,-122.379,'E'",
    "4,'2010-03-02 08:00:00',37.62,-122.379,'E','2010-03-02 08:01:00',37.62,-122.379,'M'",
    "12,'2010-03-02 09:00:00',37.70,-122.379,'M','2010-03-02 09:01:00',37.71,-122.379,'E'",
    "5,'2010-03-02 12:00:00',37.62,-122.379,'E','2010-03-02 12:01:00',37.62,-122.379,'M'",
    "5,'2010-03-02 12:01:00',37.62,-122.379,'M','2010-03-02 12:01:00',37.62,-122.379,'M'",
    "5,'2010-03-02 12:02:00',37.62,-122.379,'M','2010-03-02 12:03:00',0.0,0.0,'M'",
    "5,'2010-03-02 12:04:00',37.66,-122.379,'M','2010-03-02 12:05:00',37.67,-122.379,'E'",
    "6,'2010-03-02 13:00:00',37.62,-122.379,'E',NULL,37.62,-122.379,'M'",
    "6,'2010-03-02 13:01:00',37.62,-122.379,'M','2010-03-02 13:02:00',37.63,-122.379,'m',extra",
    "7,'2010-03-02 14:00:00',37.62,-122.379,'E','2010-03-02 14:01:00',37.62,-122.379,'E'",
    "7,'2010-03-02 15:00:00',37.62,-122.379,'E','2010-03-02 16:00:00',37.62,-122.379,'M'",
    "7,'2010-03-02 17:00:00',NaN,-122.379,'E','2010-03-02 17:01:00',37.62,-122.379,'M'",
    "7,NULL,37.62,-122.379,'E','2010-03-02 18:01:00',37.62,-122.379,'M'",
    "7,'2010-03-02 19:00:00',37.62,-122.379,'M','2010-03-02 19:01:00',37.62,-122.379,''",
    "7,'2010-03-02 20:00:00',37.62",
    "x,'2010-03-02 21:00:00',37.62,-122.379,'M','2010-03-02 21:01:00',37.62,-122.379,'M'",
]

# (taxi_id, trip_seq, start_ms, end_ms, stop latitudes, fare, passes the airport)
GOLDEN_TRIPS = [
    (1, 1, 1267466460000, 1267466580000, [37.62, 37.63, 37.64], 7.302872, True),
    (2, 2, 1267470660000, 1267470720000, [37.72, 37.82], 22.514359, False),
    (3, 1, 1267516740000, 1267516980000, [37.6, 37.62, 37.64], 11.105744, True),
    (5, 1, 1267560060000, 1267560300000, [37.62, 37.62, 37.67], 13.007180, True),
    (6, 1, 0, 1267563720000, [37.62, 37.63], 5.401436, True),
]

GOLDEN_DAILY = {"1969-12-31": 5.401436, "2010-03-01": 18.408616, "2010-03-02": 13.007180}
