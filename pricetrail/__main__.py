from pricetrail.cli import main

raise SystemExit(main())
