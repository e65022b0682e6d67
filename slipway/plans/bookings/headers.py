"""Staff-facing header rows for the booking worksheets."""

# In a lessons worksheet, these columns are followed by the questions from its form.
LESSON_HEADER = ["Order Id", "Name", "Email", "Phone", "Date Requested"]

RESERVATION_HEADER = [
    "Order Id",
    "Name",
    "Email",
    "Phone",
    "Date Requested",
    "Time In",
    "Time Out",
    "Type",
    "Member Status",
]

CLASS_TRANSACTION_HEADER = [
    "Order Id",
    "Name",
    "Email",
    "Phone",
    "Order Placed",
    "List Price",
    "Amount Paid",
    "Paid",
    "Member Status",
]

LEDGER_HEADER = [
    "Order Id",
    "Name",
    "Email",
    "Phone",
    "Type",
    "Order Placed",
    "List Price",
    "Amount Paid",
    "Paid",
    "Member Status",
]
