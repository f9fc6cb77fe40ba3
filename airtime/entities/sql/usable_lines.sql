-- The delivery lines that name a channel and a day.
SELECT * FROM delivery_lines WHERE channel_id <> '' AND date IS NOT NULL
